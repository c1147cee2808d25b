"""Writers and catalog loads: round trips, fail-if-exists, append, leaf reads, partition replacement."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from logweave.jobs import news, text
from logweave.sources.catalog import replace_partition
from logweave.sources.files import read_leaf, read_text_lines, write_json_lines, write_parquet, write_text_lines
from tests.conftest import data_dir


def test_parquet_and_text_sinks_refuse_an_existing_target(spark):
    out = os.path.join(tempfile.mkdtemp(), "x")
    df = spark.createDataFrame([("a",)], "line string")
    write_parquet(df, out)
    with pytest.raises(AnalysisException):
        write_parquet(df, out)
    with pytest.raises(AnalysisException):
        write_text_lines(df, "line", out)


def test_json_append_keeps_both_copies_and_omits_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(), "people")
    df = spark.createDataFrame([("a", None), ("b", "red")], "name string, favorite_color string")
    write_json_lines(df, out)
    write_json_lines(df, out, mode="append")
    assert spark.read.json(out).count() == 4
    raw = [r.value for r in spark.read.text(out).collect()]
    assert sorted(raw) == ['{"name":"a"}', '{"name":"a"}', '{"name":"b","favorite_color":"red"}',
                           '{"name":"b","favorite_color":"red"}']


def test_leaf_read_recovers_partition_columns(spark):
    out = os.path.join(tempfile.mkdtemp(), "layout")
    df = spark.createDataFrame([("a", "male", "US"), ("b", "female", "US"), ("c", "male", "CN")],
                               "name string, gender string, country string")
    write_parquet(df, out, partition_by=["gender", "country"])
    leaf = read_leaf(spark, out, {"gender": "male", "country": "US"})
    assert [(r.name, r.gender, r.country) for r in leaf.collect()] == [("a", "male", "US")]


def test_replacing_a_partition_is_idempotent(spark):
    loc = os.path.join(tempfile.mkdtemp(), "report")
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    def rows(d, n):
        return spark.createDataFrame([(d, p, n) for p in range(3)], "date date, pageid bigint, pv bigint")

    replace_partition(rows(d1, 1), "rerun_test_table", loc, "date", d1)
    replace_partition(rows(d2, 2), "rerun_test_table", loc, "date", d2)
    replace_partition(rows(d1, 5), "rerun_test_table", loc, "date", d1)
    got = sorted((r.date, r.pv) for r in spark.table("rerun_test_table").collect())
    assert got == [(d1, 5)] * 3 + [(d2, 2)] * 3


def test_day_reports_can_read_a_date_partitioned_copy(spark):
    folder = data_dir("sf0.001")
    day = news.latest_date(spark.read.parquet(os.path.join(folder, "news_access.parquet")))
    news.news_log_table_load(spark, folder, day, table="news_copy_for_test")
    from_copy = news.daily_page_uv(spark, folder, day, source_table="news_copy_for_test")
    assert "PartitionFilters: [isnotnull(date" in from_copy._jdf.queryExecution().executedPlan().toString()
    assert sorted(from_copy.collect()) == sorted(news.daily_page_uv(spark, folder, day).collect())


def test_replacing_never_drops_a_managed_table(spark):
    from logweave.workspace import replace_table

    spark.range(3).write.saveAsTable("someone_elses_table")
    with pytest.raises(ValueError):
        replace_table(spark.range(1), "someone_elses_table", os.path.join(tempfile.mkdtemp(), "t"))
    assert spark.table("someone_elses_table").count() == 3


def test_text_round_trip_keeps_carriage_returns(spark):
    out = os.path.join(tempfile.mkdtemp(), "lines")
    df = spark.createDataFrame([("x\r\t2",), ("plain\t1",)], "line string")
    write_text_lines(df, "line", out)
    assert sorted(r.line for r in read_text_lines(spark, out).collect()) == ["plain\t1", "x\r\t2"]


def test_rerun_of_an_empty_log_is_empty(spark):
    folder = tempfile.mkdtemp()
    schema = "date date, ts bigint, userid bigint, pageid bigint, section string, action string"
    spark.createDataFrame([], schema).write.parquet(os.path.join(folder, "news_access.parquet"))
    assert news.daily_report_rerun(spark, folder).count() == 0
