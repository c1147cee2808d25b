"""Rankings equal scores computed for every document and query."""

import math
import random
import re
from collections import Counter

import numpy as np

from logweave.llm import lexical_search
from logweave.llm.lexical_search import Best, Queries, benchmark_matches, rank_block, search, terms
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, best=20):
    """{number of the item: [(id, score)]}"""
    counts = [(i, Counter(plain_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = {}
    for k, text in enumerate(items):
        scores = []
        for i, own in counts:
            if i is None or not own:
                continue
            m = 75 + 25 * own.total() * n_docs // n_terms
            weights = [(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))), own[t]) for t in plain_terms(text)]
            scores.append((-sum(w * (1_000_000_000 * tf // (1000 * tf + 12 * m)) for w, tf in weights), i))
        found[k] = [(i, -s) for s, i in sorted(scores)[:best] if s < 0]
    return found


def test_terms():
    for text in [None, "", "A-b_c D9é É·x", "İI ß\x00\x7f~ #1", "數據 x 🙂"]:
        assert [t.decode() for t in terms(text and text.encode())] == plain_terms(text)


def test_rows_of_all_kinds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_IN_PASS", 7)
    rng = random.Random(8)
    words = [f"t{min(rng.randrange(1, 200), rng.randrange(1, 200))}" for _ in range(4000)]
    docs = [(rng.randrange(400), " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 400])))) for _ in range(600)]
    docs = [*dict(docs).items(), (1000, None), (1001, ""), (1002, "?!"), (None, "t5 t6"), (1003, "t1 " * 30000), (1004, "t9 T9"), (1005, "t9 T9")]
    items = [" ".join(rng.choices(words, k=rng.choice([1, 3, 30]))) for _ in range(20)] + [None, "", "unheard", "t9"]
    df = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, query int, score int").repartition(3)
    asked = spark.createDataFrame([(k, t, 0) for k, t in enumerate(items)], "item_id long, text string, id int")
    expected = {(k, n, i, s) for k, rows in plain_ranking(docs, items).items() for n, (i, s) in enumerate(rows, 1)}
    got = search(df, asked).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert search(df.limit(0), asked).count() == 0 and search(df, asked.limit(0)).count() == 0


def test_most_documents_are_left_out():
    rng = random.Random(9)
    found = [[b"%d" % rng.randrange(3000) for _ in range(200)] for _ in range(400)]
    queries, best = Queries([b" ".join(found[5][:30])]), [Best(1)]
    damping, weights = np.full(400, 100), np.full(len(queries.number), 5000)
    rank_block(found[:10], np.arange(10), damping[:10], queries, weights, best)
    assert best[0].ids.tolist() == [5]
    assert rank_block(found[10:], np.arange(10, 400), damping[10:], queries, weights, best) < 4


def test_benchmark_items_equal_a_plain_ranking(spark):
    for name in ("odd", "sf0.001"):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()]
        items = spark.read.parquet(f"{data_dir(name)}/benchmark.parquet").collect()
        expected = plain_ranking(docs, [r.text for r in items])
        rows = sorted((items[k].item_id, n, i, s) for k, found in expected.items() for n, (i, s) in enumerate(found, 1))
        got = benchmark_matches(spark, data_dir(name)).collect()
        assert sorted(map(tuple, got)) == rows
