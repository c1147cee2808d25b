"""Targets equal a plain reshare, quotas a plain Sainte-Laguë, and the mix follows both."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logweave.llm import mixing
from tests.conftest import data_dir


def plain_targets(sizes, weights, ceiling):
    """Reshare the excess until no source is above its ceiling."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(ceiling * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: ceiling * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and share[s] > ceiling * sizes[s]}
        if not above:
            return share
        full |= above


def test_targets_and_taken_words(spark):
    rng = random.Random(8)
    sources = ["a", "B", "é", None, "=", "", "big", "tiny"]
    rows = [(i, "big" if i % 3 == 0 else rng.choice(sources[:6]), "w " * rng.randint(0, 40), 1, 2) for i in range(3000)]
    rows += [(5000, "tiny", "one two", 1, 2), (5001, "tiny", None, 1, 2), (5001, "tiny", None, 1, 2), (None, None, "x y", 1, 2)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, TAKEN int, _name int")
    df = df.selectExpr("*", "3 AS _start", "4 AS _bucket", "5 AS _1", "6 AS _plan_name", "7 AS quotas")
    assert mixing.mix_sources(df, (5, 2, 1)).select("_name", "_start", "_bucket", "_1", "_plan_name", "quotas").distinct().collect() == [(2, 3, 4, 5, 6, 7)]
    got = mixing.mix_sources(df, (5, 2, 1)).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r["size"] == len((r.text or "").split())
        assert 0 <= r.taken <= 3 * r["size"]
        assert (r.shard is None) == (r.taken == 0)
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = plain_targets(sizes, (5, 2, 1), 3)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6 * (1 + targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(df.repartition(5, "text"), (5, 2, 1)).collect()
    key = lambda r: (r.doc_id or -1, r["size"], r.taken, r.shard or -1)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_documents_follow_their_targets(spark):
    for name in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()
        sizes = Counter()
        for r in docs:
            sizes[r.source] += len((r.text or "").encode().split())
        targets, taken = plain_targets(sizes, (5, 2, 1), 3), Counter()
        got = mixing.mixed_documents(spark, data_dir(name)).collect()
        assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r.doc_id, len((r.text or "").encode().split())) for r in docs)
        for r in got:
            assert r.taken <= 3 * r["size"]
            taken[r.source_size, round(r.target, 3)] += r.taken
        assert sum(taken.values()) <= sum(sizes.values()) + len(sizes)
        expected = Counter()
        for s in sizes:
            expected[sizes[s], round(targets[s], 3)] += targets[s]
        assert taken.keys() == expected.keys() and all(abs(taken[k] - expected[k]) <= len(sizes) for k in taken)


def test_quotas_equal_a_plain_apportionment(spark):
    targets = {"a": 500.0, "b": 301.0, "c": 90.0, "d": 9.0, None: 0.0}
    seats, order = {s: 0 for s in targets}, []
    for _ in range(100):
        best = max((s for s in targets if targets[s]), key=lambda s: targets[s] / (2 * seats[s] + 1))
        seats[best] += 1
        order.append(best)
    rows = mixing.apportion(spark.createDataFrame(list(targets.items()), "_source string, target double"), 100, 4).collect()
    for row in rows:
        assert row.quotas == [order[: 25 * (i + 1)].count(row._source) for i in range(4)]


def test_small_sources_stay_in_the_mix(spark):
    rows = [(i, "big", "w " * 5000) for i in range(40)]
    rows += [(1000 + i, f"small {i // 2}", "w " * (1 + i % 7)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(df, (5, 2, 1), blocks=64).cache()
    sources = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in sources)
    assert mixing.repeat_rows(mixed, df.columns).select("source").distinct().count() == len(sources) == 301


def test_many_similar_sources_share_all_blocks(spark):
    targets = [("big", 2000.0)] + [(f"s{i:03}", 4.49) for i in range(900)]
    total, seats = sum(t for _, t in targets), {s: 0 for s, _ in targets}
    for _ in range(6041):
        seats[max(targets, key=lambda t: t[1] / (2 * seats[t[0]] + 1))[0]] += 1
    rows = mixing.apportion(spark.createDataFrame(targets, "_source string, target double"), 6041, 1).collect()
    assert round(total) == 6041 and {r._source: r.quotas[0] for r in rows} == seats


def test_rows_repeat_and_empty_tables_mix(spark):
    df = spark.createDataFrame([(1, "a", "x y"), (2, "b", "x y z"), (3, "b", "")], "doc_id long, source string, text string")
    mixed = mixing.repeat_rows(mixing.mix_sources(df, (5, 1)), df.columns)
    assert mixed.columns == df.columns
    assert mixed.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 3 or doc_id = 3").count() == 0
    assert mixing.mix_sources(df.limit(0), (5, 2, 1)).count() == 0
    blank = mixing.mix_sources(df.where("doc_id = 3"), (5, 2, 1)).collect()
    assert [(r.target, r.taken) for r in blank] == [(0, 0)]
