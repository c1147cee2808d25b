"""Inputs at the edge of types and times: late messages, huge numbers, text after JSON objects."""

import datetime as dt
import operator

import pytest
from pyspark.sql import functions as F

from logweave.functions.values import rate_half_up, utc_day_of_millis
from logweave.operators import custom
from logweave.plans.ads import ad_click_bursts
from logweave.sources import catalog
from logweave.sources.news_feed import BUS_RECORD_SCHEMA
from logweave.streaming import news
from logweave.workspace import fresh_dir, replace_table

BIG = 9007199254740993


def messages(partition, offsets, day, ts=None):
    """Bus messages made up for the test."""
    at = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    body = lambda o: f"2026-03-{day:02d} {ts or int(at.timestamp() * 1000) + o} 7 {o} sport view".encode()
    return [(None, body(o), "hits", partition, o, at + dt.timedelta(seconds=o), 0) for o in offsets]


def test_late_bus_partitions_land_once_across_restarts(spark):
    out, bus = fresh_dir(spark, "bus"), fresh_dir(spark, "bus-files")
    landing = None
    # The newest partition first, then days older ones, redeliveries, and a time no timestamp can hold.
    waves = [messages(0, range(50), 20), messages(1, range(40), 2) + messages(0, range(10), 20), messages(1, range(30, 60), 2)]
    waves.append(messages(2, [0], 9, ts=2**63 - 1))
    for wave in waves:
        spark.createDataFrame(wave + wave[:5], BUS_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(bus)
        records = spark.readStream.schema(BUS_RECORD_SCHEMA).parquet(bus)
        landing = news.land_news_feed(records, f"{out}/landing", f"{out}/checkpoint")
    hits = [(r.partition, r.offset) for r in news.landed_hits(spark, landing, streaming=False).collect()]
    assert sorted(hits) == [(0, o) for o in range(50)] + [(1, o) for o in range(60)]
    assert spark.read.parquet(landing).where("status = 'quarantine'").count() == 1
    assert news.run_metric(spark, landing, "page_pv", f"{out}/pv").agg(F.sum("pv")).first()[0] == 110


@pytest.mark.parametrize("n, d, rate", [(1449999, 10**7, 0.14), (29, 200, 0.15), (0, 3, 0.0), (1, 0, None), (10**15, 3, 333333333333333.33)])
def test_rates_are_rounded_once(spark, n, d, rate):
    assert spark.range(1).select(rate_half_up(F.lit(n), F.lit(d))).first()[0] == rate


def test_days_beyond_the_calendar_are_null(spark):
    assert spark.range(1).select(utc_day_of_millis(F.lit(2**63 - 1))).first()[0] is None


def test_user_functions_keep_large_ids_beside_nulls(spark):
    df = spark.createDataFrame([(BIG, 1), (BIG - 1, 2), (None, 4), (BIG, 8)], "id long, v long").coalesce(1)
    ids = {BIG, BIG - 1, None}
    assert {r.id for r in custom.map_values(df, lambda s: s, "id", "bigint").collect()} == ids
    rows = custom.flat_map_rows(df, lambda v: [None, v], "v", "w", "bigint").collect()
    assert {r.id for r in rows} == ids and sum(r.w is None for r in rows) == 4
    assert {r.id for r in custom.map_partitions(df, lambda frames: frames, df.schema).collect()} == ids
    lists = df.select(F.array("id", "v").alias("ids"))
    assert {r.x for r in custom.flat_map_rows(lists, lambda v: v[:1], "ids", "x", "bigint").collect()} == ids
    folded = custom.reduce_groups(df, ["id"], "v", operator.add, "bigint").collect()
    assert {(r.id, r.v) for r in folded} == {(BIG, 9), (BIG - 1, 2), (None, 4)}


def test_bursts_cross_a_full_minute(spark):
    at = [dt.datetime(2026, 3, 1, 12, 0, 59), dt.datetime(2026, 3, 1, 12, 1, 0), dt.datetime(2026, 3, 1, 12, 2, 0)]
    clicks = spark.createDataFrame([(t, "u", 1) for t in at], "ts timestamp, username string, ad_id long")
    assert [(r.last_click, r.clicks) for r in ad_click_bursts(clicks).collect()] == [(at[1], 2)]


def test_tables_in_a_database_and_failed_loads(spark):
    name = f"reports_{fresh_dir(spark, 'x')[-12:]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_dir(spark, 'database')}'")
    day = dt.date(2026, 3, 1)
    rows = spark.createDataFrame([(1, day)], "pv int, date date")
    catalog.replace_partition(rows, f"{name}.page_pv", fresh_dir(spark, "pv"), "date", day)
    assert spark.table(f"{name}.page_pv").count() == 1
    replace_table(rows, f"{name}.loaded", fresh_dir(spark, "loaded"), ["date"])
    with pytest.raises(Exception):
        replace_table(rows.select(F.raise_error(F.lit("made to fail")).alias("pv"), "date"), f"{name}.loaded", fresh_dir(spark, "loaded"))
    assert spark.table(f"{name}.loaded").collect() == rows.collect()
