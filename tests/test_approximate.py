"""Sketch-based visitor counts stay within their stated error of the exact counts."""

from pyspark.sql import functions as F

from logweave.jobs import live, news, search
from logweave.sources.news_feed import parse_messages
from logweave.sources.tables import read_table
from tests.conftest import data_dir


def _check(pairs, small_limit=None):
    assert pairs, "no groups compared"
    errors = []
    for exact, estimate in pairs:
        rel = abs(estimate - exact) / exact
        if small_limit is not None and exact <= small_limit:
            assert estimate == exact or rel <= 0.02, (exact, estimate)
        else:
            errors.append(rel)
    assert all(e <= 0.10 for e in errors)
    if errors:
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_daily_page_uv_estimates(spark):
    folder = data_dir("sf0.01")
    hits = read_table(spark, folder, "news_access")
    views = hits.where("action = 'view' AND pageid IS NOT NULL")
    exact = views.groupBy("date", "pageid").agg(
        (F.count_distinct("userid") + F.max(F.col("userid").isNull().cast("int"))).alias("uv"))
    joined = exact.join(news.approx_daily_page_uv(spark, folder), ["date", "pageid"], "full")
    rows = joined.collect()
    assert all(r.uv is not None and r.uv_estimate is not None for r in rows)
    _check([(r.uv, r.uv_estimate) for r in rows], small_limit=100)


def test_keyword_uv_estimates(spark):
    folder = data_dir("sf0.01")
    exact = search.keyword_daily_uv(spark, folder)
    joined = exact.join(search.approx_keyword_uv(spark, folder), ["date", "keyword"], "full").collect()
    assert all(r.uv is not None and r.uv_estimate is not None for r in joined)
    _check([(r.uv, r.uv_estimate) for r in joined])


def test_live_page_uv_estimates_over_sliding_hours(spark):
    folder = data_dir("sf0.01")
    hits = parse_messages(read_table(spark, folder, "news_feed")).where("action = 'view' AND pageid IS NOT NULL")
    w = F.window("ts", "1 hour", "10 minutes")
    exact = hits.groupBy(w.alias("w"), "pageid").agg(
        (F.count_distinct("userid") + F.max(F.col("userid").isNull().cast("int"))).alias("uv")
    ).select(F.col("w.start").alias("window_start"), "pageid", "uv")
    approx = live.approx_live_page_uv(spark, folder)
    joined = exact.join(approx, ["window_start", "pageid"], "full").collect()
    assert all(r.uv is not None and r.uv_estimate is not None for r in joined)
    _check([(r.uv, r.uv_estimate) for r in joined])


def test_page_uv_rollup_from_daily_sketches(spark):
    folder = data_dir("sf0.01")
    views = read_table(spark, folder, "news_access").where("action = 'view' AND pageid IS NOT NULL")
    exact = views.groupBy("pageid").agg(
        F.countDistinct("date").alias("d"), F.count("*").alias("n"),
        (F.count_distinct("userid") + F.max(F.col("userid").isNull().cast("int"))).alias("uv"))
    rows = exact.join(news.page_uv_rollup(spark, folder), "pageid", "full").collect()
    assert all(r.d == r.days and r.n == r.pv for r in rows)
    _check([(r.uv, r.uv_estimate) for r in rows], small_limit=100)


def test_hourly_sketches_roll_up_to_daily_sections(spark):
    folder = data_dir("sf0.01")
    exact = news.section_daily_uv(spark, folder).collect()
    rolled = {(r.date, r.section): (r.pv, r.uv_estimate) for r in news.news_hourly_rollup(spark, folder).collect()}
    assert set(rolled) == {(r.date, r.section) for r in exact}  # null section is a group of its own
    assert all(rolled[(r.date, r.section)][0] == r.pv for r in exact)
    _check([(r.uv, rolled[(r.date, r.section)][1]) for r in exact], small_limit=100)
