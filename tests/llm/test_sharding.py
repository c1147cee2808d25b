"""Shards are near equal, gapless and stable, whatever the sizes and copies."""

from collections import Counter, defaultdict
from zlib import crc32

from logweave.llm import sharding
from tests.conftest import data_dir


def placed(spark, rows, shards, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, SHARD string, _key int")
    out = sharding.shard_by_bytes(df.select("doc_id", "text", "SHARD"), shards, **options).collect()
    assert len(out) == len(rows)
    by_shard = defaultdict(list)
    for row in out:
        assert row["size"] == len((row.text or "").encode()) + 8
        by_shard[row["shard"]].append(row)
    for group in by_shard.values():
        assert sorted(r.slot for r in group) == list(range(len(group)))
    return by_shard


def test_sizes_are_near_equal_with_a_third_of_copies(spark):
    rows = [(i, "copy é" * 9 if i % 3 == 0 else f"text {i} " * (i % 17), None, 0) for i in range(6000)]
    shards = placed(spark, rows, 7, range_bytes=20_000)
    sizes = [sum(r["size"] for r in shards[k]) for k in range(7)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 7 + 200
    again = placed(spark, rows[::-1], 7, range_bytes=20_000)
    assert {r.doc_id: (k, r.slot) for k in shards for r in shards[k]} == {r.doc_id: (k, r.slot) for k in again for r in again[k]}


def test_small_groups_of_copies_share_a_shard(spark):
    rows = [(i, f"text {i // 3}", None, 0) for i in range(30_000)]
    shards = placed(spark, rows, 4)
    homes = defaultdict(set)
    for k, group in shards.items():
        for row in group:
            homes[row.text].add(k)
    assert all(len(home) == 1 for home in homes.values())


def test_other_columns_stay(spark):
    df = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text", "1 AS _key", "2 AS key", "3 AS range", "4 AS row", "5 AS id")
    out = sharding.shard_by_bytes(df, 3)
    assert out.columns == [*df.columns, "size", "shard", "slot"]
    assert out.select("_key", "key", "range", "row", "id").distinct().collect() == [(1, 2, 3, 4, 5)]


def test_documents_are_sharded_whole(spark):
    for name in ("odd", "sf0.01"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").collect()
        got = sharding.sharded_documents(spark, data_dir(name)).collect()
        rows = [(r.doc_id, len((r.text or "").encode()) + 8, crc32((r.text or "").encode())) for r in docs]
        assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(rows)
        slots, sizes = defaultdict(list), Counter()
        for r in got:
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r["size"]
        assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        largest = max(size for _, size, _ in rows)
        assert all(abs(sizes[k] - sum(sizes.values()) / 24) <= 1.5 * largest for k in range(24))


def test_odd_rows(spark):
    odd = [(None, None, None, 0), (1, "", "x", 0), (1, "", "x", 0), (2, "x" * 100_000, None, 0), (None, "a", None, 0)]
    assert sum(map(len, placed(spark, odd, 3).values())) == 5
    assert placed(spark, [], 3) == {}
    assert set(placed(spark, [(5, "only", None, 0)], 24)) <= set(range(24))
