"""Sketches are exact while small, merge like sets, and estimate within their error."""

import hashlib
import random

from pyspark.sql import functions as F

from logweave.llm import fingerprints as fp
from tests.conftest import data_dir


def shingles(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_estimates_against_exact_sets(spark):
    rng = random.Random(4)
    long = [str(rng.random()) for _ in range(6000)]
    pairs = [
        (None, None), ("", " \n"), ("a", ""), ("a b", "a b"), ("a b c d e f", "a b c d e g"), ("a a a a a a a", "a a a a a"),
        (" ".join(long), " ".join(long[:3000])), (" ".join(long[:4000]), " ".join(long[2000:])), ("x" * 40_000, "y"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string").select("*", fp.sketch(F.col("a")).alias("s"), fp.sketch(F.col("b")).alias("t"))
    s, t = F.col("s"), F.col("t")
    union = fp.merge(s, t)
    rows = df.select("a", "b", fp.resemblance(s, t).alias("r"), fp.containment(s, t).alias("c"), fp.distinct_shingles(union).alias("n")).collect()
    for row in rows:
        a, b = shingles(row.a), shingles(row.b)
        exact = len(a | b) < fp.SIZE
        assert abs(row.r - (len(a & b) / len(a | b) if a | b else 1)) <= (1e-9 if exact else 0.15)
        assert abs(row.c - (len(a & b) / len(a) if a else 1)) <= (1e-9 if exact else 0.25)
        assert abs(row.n - len(a | b)) <= (1e-9 if exact else 0.3 * len(a | b))


def test_edited_copies_use_the_next_document(spark):
    for name in ("odd", "sf0.001"):
        docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(data_dir(name) + "/documents.parquet").collect())
        rows = {r.doc_id: r for r in fp.fingerprinted_documents(spark, data_dir(name)).collect()}
        assert len(rows) == len(docs)
        for i, (doc_id, text) in enumerate(docs):
            following, quarter, row = docs[(i + 1) % len(docs)], len(text) // 4, rows[doc_id]
            edited = text[: len(text) - quarter] + following[1][:quarter]
            assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            a, b = shingles(text), shingles(edited)
            assert abs(row.near_edited - (len(a & b) / len(a | b) if a | b else 1)) <= 0.2
            assert (row.fingerprint == rows[following[0]].fingerprint) == (row.near_next == 1)


def test_neighbours_over_many_ranges(spark):
    ids = random.Random(1).sample(range(10**12), 500)
    placed, order = fp.with_next(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id", rows_in_range=7)
    got = placed.withColumn("next", F.lead("doc_id").over(order)).where("not _extra").collect()
    ids.sort()
    assert sorted((r.doc_id, r.next) for r in got) == list(zip(ids, ids[1:] + ids[:1]))
    empty, order = fp.with_next(spark.createDataFrame([], "doc_id long"), "doc_id")
    assert empty.withColumn("next", F.lead("doc_id").over(order)).count() == 0
