"""Rows handed to a caller's sink arrive once, also after failures.  Clicks and lines are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from logweave.jobs import live, visits
from logweave.operators.custom import for_each_partition
from tests.compare import spark_rows

CLICKS = "ts timestamp, date string, username string, ad_id bigint"
NOON = dt.datetime(2026, 3, 1, 12)


def _file_sink(folder, broken=""):
    """Keeps a file for each delivery; breaks off while writing if a file named ``broken`` exists."""

    def send(delivery, batches):
        with open(os.path.join(folder, delivery), "w") as file:
            for batch in batches:
                for row in batch.to_pylist():
                    print(row["ad_id"], file=file)
                    if broken and os.path.exists(broken):
                        raise OSError("sink is down")

    return send


def _held(folder):
    return sorted(int(n) for name in os.listdir(folder) for n in open(os.path.join(folder, name)))


def test_a_repeated_delivery_adds_nothing(spark):
    sink, folder = tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="delivery-")
    df = spark.range(1000).withColumnRenamed("id", "ad_id").repartition(7)
    broken = os.path.join(folder, "broken")
    open(broken, "w").close()
    with pytest.raises(Exception, match="sink is down"):
        for_each_partition(df, _file_sink(sink, broken), f"{folder}/out")
    assert _held(sink) != list(range(1000))
    os.rename(broken, f"{broken}-no-more")
    for _ in range(2):
        for_each_partition(df, _file_sink(sink, broken), f"{folder}/out")
        assert _held(sink) == list(range(1000))


def test_clicks_are_billed_once_over_failures_and_restarts(spark):
    tables, sink = tempfile.mkdtemp(prefix="billing-"), tempfile.mkdtemp(prefix="sink-")
    broken, out = os.path.join(tables, "broken"), os.path.join(tables, "out")
    spark.createDataFrame([("bot", True), ("eve", False)], "username string, blocked boolean").write.parquet(f"{tables}/blacklist.parquet")

    def arrive(rows):
        frame = spark.createDataFrame([(NOON, "2026-03-01", user, ad) for user, ad in rows], CLICKS)
        frame.coalesce(1).write.mode("append").parquet(f"{tables}/ad_clicks.parquet")

    arrive([("ann", 1), ("ann", 1), (None, 2), ("bot", 3), ("eve", 4)])
    open(broken, "w").close()
    with pytest.raises(Exception, match="sink is down"):
        live.ad_billing_delivery(spark, tables, _file_sink(sink, broken), out)
    os.rename(broken, f"{broken}-no-more")
    live.ad_billing_delivery(spark, tables, _file_sink(sink, broken), out)
    assert _held(sink) == [1, 2, 4]
    arrive([("ann", 1), ("ann", 5)])
    for _ in range(2):
        live.ad_billing_delivery(spark, tables, _file_sink(sink, broken), out)
        assert _held(sink) == [1, 2, 4, 5]


def test_live_traffic_shows_batches_and_goes_on_after_a_restart(spark, capsys):
    events, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="traffic-")

    def arrive(*lines):
        frame = spark.createDataFrame([(bytearray(line),) for line in lines], "body binary")
        frame.coalesce(1).write.mode("append").parquet(f"{events}/landed")

    arrive(b"1000\ta\t5\t1", b"2000\tb\t7\t1", b"300000\tb\t1\t1", b"\xff\t", b"no line")
    live.live_device_traffic(spark, f"{events}/landed", preview=10, out_dir=out)
    assert "Batch 0" in capsys.readouterr().out
    arrive(b"3000\ta\t2\t1", b"4000\tc\t0\t0")
    for _ in range(2):
        got = live.live_device_traffic(spark, f"{events}/landed", out_dir=out)
        assert spark_rows(got) == [(0, 4, 3, 14, 3, "a", 7), (300_000, 1, 1, 1, 1, "b", 1)]


def test_active_visitors_come_from_stored_days(spark):
    tables = tempfile.mkdtemp(prefix="visitors-")
    days = [dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 28), dt.date(2026, 3, 10)]
    rows = [(days[0], 1, 7, 1, "a", "view"), (days[0], 2, None, 1, None, "view"), (days[1], 3, 7, 1, "b", "view"),
            (days[1], 3, 40_000, 1, "b", "view"), (days[2], 4, -3, 1, "a", "view"), (days[3], 5, None, None, None, "register")]
    hits = spark.createDataFrame(rows, "date date, ts bigint, userid bigint, pageid bigint, section string, action string")
    hits.write.parquet(f"{tables}/news_access.parquet")
    whole = spark_rows(visits.active_visitors(spark, tables))
    assert (days[1], None, 2, 3, 3) in whole and (days[2], None, 1, 1, 4) in whole and (days[3], None, 0, 0, 1) in whole
    for day in (days[2], days[0], days[3], days[1], days[0]):
        by_day = visits.active_visitors(spark, tables, str(day), f"{tables}/store")
    assert spark_rows(by_day) == whole
