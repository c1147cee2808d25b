"""Fingerprints, links and classes equal brute force."""

import random
import re

import numpy as np
import xxhash

from logweave.llm import simhash
from logweave.llm.components import components
from tests.conftest import data_dir


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > len(hashes) / 2)


def plain_classes(prints):
    """Smallest id reachable over at most two differing bits, for {id: fingerprint}."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if least[j] < least[i] and (prints[i] ^ prints[j]).bit_count() <= 2:
                    least[i], changed = least[j], True
    return least


def test_fingerprints_equal_a_plain_majority():
    for text in [None, "", " \n", "One", "one TWO", "A b c", "É b c d", "a b c " * 50, "x" * 9000 + " y z w"]:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text), text


def test_close_pairs_equal_all_pairs():
    rng = random.Random(1)
    for radius in (0, 1, 2, 3, 5):
        seeds = [rng.getrandbits(64) for _ in range(40)]
        values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(8)} | {0, 2**64 - 1}
        values = np.array(sorted(values), dtype=np.uint64)
        i, j = simhash.close_pairs(values, radius)
        expected = {
            (a, b) for a in range(len(values)) for b in range(a) if (int(values[a]) ^ int(values[b])).bit_count() <= radius
        }
        assert {(b, a) for a, b in zip(i.tolist(), j.tolist())} == expected


def test_crowded_keys_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 16)
    rng = random.Random(2)
    values = {7 << 40 | 1 << rng.randrange(24) | 1 << rng.randrange(24) for _ in range(400)} | {rng.getrandbits(62) for _ in range(50)}
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.node: r.component for r in components(simhash.close_links(df)).collect()}
    assert {v: got.get(v, v) for v in values} == plain_classes({v: v for v in values})


def test_components_of_a_long_chain_with_repeats(spark):
    rows = [(i, i + 1) for i in range(60)] + [(5, 4), (5, 5), (100, 101), (None, 3), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(rows, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_document_classes_equal_brute_force(spark):
    for name in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()
        prints = {r.doc_id: plain_fingerprint(r.text) for r in docs}
        expected = plain_classes(prints)
        got = simhash.near_duplicate_documents(spark, data_dir(name)).collect()
        assert len(got) == len(docs)
        for r in got:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", expected[r.doc_id])


def test_one_row_of_each_class_stays(spark):
    rows = [
        (3, "a b c d e"), (1, "A b c d e"), (1, "A b c d e"), (2, None), (5, ""), (None, "a b c d e"), (None, None),
        (9, "q r s t u v"), (9, "some quite different words here"), (None, "a text without any id at all"),
    ]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, component_id int, _least int")
    df = df.selectExpr("*", "1 AS _hash", "2 AS hash", "3 AS check", "4 AS _0", "5 AS _order")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert kept.select("_hash", "hash", "check", "_0", "_order").distinct().collect() == [(1, 2, 3, 4, 5)]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, "A b c d e"), (2, ""), (9, "q r s t u v"), (9, "some quite different words here"), (0, "a text without any id at all")]
    )
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0
