"""Removed words equal a search of every passage in all earlier documents."""

import hashlib
import random

from logweave.llm.repeated_passages import blocks, document_passages, drop_repeated_passages, smallest_in_reach
from tests.conftest import data_dir

import numpy as np


def plain_rest(docs, size):
    """{key: (kept words, words, removed)} for (key, id, text) rows."""
    first = {}
    for _, i, text in docs:
        words = (text or "").encode().split()
        for k in range(len(words) - size + 1) if i is not None else ():
            passage = tuple(words[k : k + size])
            first[passage] = min(i, first.get(passage, i))
    found = {}
    for key, i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - size + 1) if i is not None else ():
            if first[tuple(words[k : k + size])] < i:
                gone.update(range(k, k + size))
        rest = b" ".join(w for k, w in enumerate(words) if k not in gone)
        found[key] = (rest.decode(), len(words), len(gone))
    return found


def test_smallest_in_reach():
    values = np.array(random.Random(1).choices(range(99), k=40))
    for reach in range(1, 40):
        assert smallest_in_reach(values, reach).tolist() == [values[i : i + reach].min() for i in range(41 - reach)]


def test_blocks_hold_every_passage_once():
    text = b" ".join(b"%d" % random.Random(2).randrange(30) for _ in range(500))
    found = blocks(text, 50)
    assert [at for at, *_ in found] == [0, *np.cumsum([n for _, n, *_ in found])[:-1].tolist()]
    assert sum(n for _, n, *_ in found) == 451


def made_up_documents(size):
    """Texts put together from shared passages, with changed words, repeats, copies and equal ids."""
    rng = random.Random(size)
    passages = [[f"w{rng.randrange(200)}" for _ in range(rng.randint(size // 2, 4 * size))] for _ in range(12)]
    docs = []
    for key in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "changed"
            words += part[rng.randrange(3) :] + [f"own{rng.randrange(999)}" for _ in range(rng.randint(0, 9))]
        docs.append((key, rng.randrange(120), " ".join(words)))
    docs += [(200 + k, i, docs[k][2]) for k, i in enumerate([3, 500, None])]
    return docs + [(300, None, None), (301, 0, ""), (302, 7, " \n"), (303, 8, "tick " * 300), (304, 9, "tick " * 900), (305, 9, "tick " * 900)]


def test_rows_of_all_kinds(spark):
    for size in (6, 12, 50):
        docs = made_up_documents(size)
        df = spark.createDataFrame([(*d, d[0], d[0], d[0]) for d in docs], "k int, doc_id long, text string, id int, key int, spans int")
        rows = drop_repeated_passages(df, passage_words=size).collect()
        assert {r.k: tuple(r.kept) for r in rows} == plain_rest(docs, size)
        assert len(rows) == len(docs) and all(r.k == r.id == r.key == r.spans for r in rows)
    assert drop_repeated_passages(df.limit(0)).count() == 0


def test_documents_equal_a_plain_search(spark):
    for name in ("sf0.001", "odd"):
        docs = [(r.doc_id, r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()]
        expected = {k: (n, gone, hashlib.sha256(rest.encode()).hexdigest()) for k, (rest, n, gone) in plain_rest(docs, 50).items()}
        got = document_passages(spark, data_dir(name)).collect()
        assert len(got) == len(docs)
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected
        assert name == "odd" or any(gone for _, gone, _ in expected.values())
