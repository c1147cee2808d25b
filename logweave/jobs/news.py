"""News-site batch jobs over ``news_access``.

Single-day jobs take ``report_date``.  The nightly entry points
(``daily_page_pv``, ``news_offline_report``) default to the day before the
run; the other day reports default to the most recent day in the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans import news as plan
from logweave.sources.catalog import replace_partition
from logweave.sources.files import read_text_lines
from logweave.sources.news_feed import VALID_HITS_SQL, classify_lines, classify_messages, once_only
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir, point_table, replace_table


def _hits(spark: SparkSession, tables_dir: str, source_table: str | None = None) -> DataFrame:
    """The news log: the raw table, or a date-partitioned catalog copy when ``source_table`` is given."""
    if source_table:
        return spark.table(source_table).select("date", "ts", "userid", "pageid", "section", "action")
    return read_table(spark, tables_dir, "news_access")


def nightly_day(report_date: str | dt.date | None, run_date: str | dt.date | None) -> dt.date:
    """The day a nightly report covers: ``report_date``, or the day before the run (default: today in UTC)."""
    if report_date is not None:
        return _as_date(report_date)
    return (dt.datetime.now(dt.UTC).date() if run_date is None else _as_date(run_date)) - dt.timedelta(days=1)


def latest_date(hits: DataFrame) -> dt.date | None:
    """The most recent logged day (a one-column aggregate)."""
    return hits.agg(F.max("date")).first()[0]


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def _day(report_date: str | dt.date | None, hits: DataFrame) -> str | dt.date | None:
    return latest_date(hits) if report_date is None else report_date


def daily_page_pv(
    spark: SparkSession,
    tables_dir: str,
    report_date: str | dt.date | None = None,
    source_table: str | None = None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Views per page on one report day (default: the day before ``run_date``, which is today)."""
    return plan.page_pv(plan.one_day(_hits(spark, tables_dir, source_table), nightly_day(report_date, run_date)))


def daily_page_uv(
    spark: SparkSession, tables_dir: str, report_date: str | dt.date | None = None, source_table: str | None = None
) -> DataFrame:
    """Distinct viewers per page on one report day, anonymous viewers counting as one."""
    hits = _hits(spark, tables_dir, source_table)
    day = _day(report_date, hits)
    return plan.page_uv(plan.one_day(hits, day))


def daily_section_pv(
    spark: SparkSession, tables_dir: str, report_date: str | dt.date | None = None, source_table: str | None = None
) -> DataFrame:
    """Views per section on one report day."""
    hits = _hits(spark, tables_dir, source_table)
    day = _day(report_date, hits)
    return plan.section_pv(plan.one_day(hits, day))


def daily_register_rate(
    spark: SparkSession, tables_dir: str, report_date: str | dt.date | None = None, source_table: str | None = None
) -> DataFrame:
    """Registrations per anonymous view on one report day."""
    hits = _hits(spark, tables_dir, source_table)
    day = _day(report_date, hits)
    return plan.register_rate(plan.one_day(hits, day), day)


def daily_bounce_rate(
    spark: SparkSession, tables_dir: str, report_date: str | dt.date | None = None, source_table: str | None = None
) -> DataFrame:
    """Single-view registered users per registered view on one report day."""
    hits = _hits(spark, tables_dir, source_table)
    day = _day(report_date, hits)
    return plan.bounce_rate(plan.one_day(hits, day), day)


def news_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five daily news metrics for every logged day."""
    return plan.daily_metrics(_hits(spark, tables_dir))


def top_pages_per_section(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three most viewed pages of every day and section."""
    return plan.top_pages_per_section(_hits(spark, tables_dir), n)


def approx_daily_page_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per page and day, from HLL sketches."""
    return plan.approx_page_uv(_hits(spark, tables_dir))


def section_daily_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct viewers per day and section."""
    return plan.section_daily_uv(_hits(spark, tables_dir))


def hourly_views_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per UTC hour of day and section over the whole log."""
    return plan.hourly_views_profile(_hits(spark, tables_dir))


def page_uv_rollup(spark: SparkSession, tables_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Store daily per-page visitor sketches, then roll them up over every stored day."""
    out = sketch_dir or fresh_dir(spark, "page-sketches")
    sketches = plan.daily_page_sketches(_hits(spark, tables_dir))
    sketches.write.mode("errorifexists").partitionBy("date").parquet(out)
    return plan.page_uv_rollup(spark.read.schema(sketches.schema).parquet(out))


def news_hourly_rollup(spark: SparkSession, tables_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Store hourly per-section visitor sketches, then roll the hours up to daily section views and visitors."""
    out = sketch_dir or fresh_dir(spark, "hourly-section-sketches")
    sketches = plan.hourly_section_sketches(_hits(spark, tables_dir))
    sketches.write.mode("errorifexists").partitionBy("date").parquet(out)
    return plan.daily_section_rollup(spark.read.schema(sketches.schema).parquet(out))


def news_offline_report(
    spark: SparkSession,
    tables_dir: str,
    report_date: str | dt.date | None = None,
    table_prefix: str = "news",
    source_table: str | None = None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """The nightly job: save page PV, page UV and section PV for the day; return the rate summary.

    Only the report day is read.  It is reduced once to per (user, page,
    section) counts, which are kept for the five derivations instead of
    rescanning the log.  With ``source_table`` (a date-partitioned copy of
    the log) only the report day's partition is listed and read.
    """
    hits = _hits(spark, tables_dir, source_table)
    day = nightly_day(report_date, run_date)
    day_hits = plan.one_day(hits, day)
    base = day_hits.groupBy("date", "userid", "pageid", "section").agg(
        F.count_if(plan.is_view()).alias("_views"), F.count_if(plan.is_registration()).alias("_regs")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        viewed = base.where(F.col("_views") > 0)
        pages = viewed.where(F.col("pageid").isNotNull())
        page_pv = pages.groupBy("date", "pageid").agg(F.sum("_views").cast("bigint").alias("pv"))
        page_uv = pages.groupBy("date", "pageid").agg(
            (F.count_distinct("userid") + F.max(F.when(F.col("userid").isNull(), 1).otherwise(0))).alias("uv")
        )
        section_pv = viewed.groupBy("date", "section").agg(F.sum("_views").cast("bigint").alias("pv"))
        for name, df in (("page_pv", page_pv), ("page_uv", page_uv), ("section_pv", section_pv)):
            table = f"{table_prefix}_{name}"
            replace_partition(df, table, fresh_dir(spark, table), "date", day)
        per_user = base.groupBy("userid").agg(F.sum("_views").alias("_views"), F.sum("_regs").alias("_regs"))
        summary = plan.day_summary_from_users(per_user, day)
        return spark.createDataFrame(summary.collect(), summary.schema)
    finally:
        base.unpersist()


def daily_report_rerun(
    spark: SparkSession,
    tables_dir: str,
    report_dates: Sequence[str | dt.date] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load daily page PV for each date in turn into one date-partitioned table.

    Each run replaces only its own date's partition, so reruns and backfills
    never double count.  Defaults: a fresh table and the two latest logged
    days run as d1, d2, d1.
    """
    hits = _hits(spark, tables_dir)
    if report_dates is None:
        last = latest_date(hits)
        report_dates = [] if last is None else [last - dt.timedelta(days=1), last, last - dt.timedelta(days=1)]
    if not report_dates:
        return plan.page_pv(hits.limit(0))
    name = table or f"page_pv_report_{fresh_dir(spark, 'x').rsplit('-', 1)[-1]}"
    location = fresh_dir(spark, name)
    for day in report_dates:
        replace_partition(plan.page_pv(plan.one_day(hits, day)), name, location, "date", _as_date(day))
    return spark.table(name).select("date", "pageid", "pv")


def news_log_table_load(
    spark: SparkSession, tables_dir: str, report_date: str | dt.date | None = None, table: str = "news_access_log"
) -> DataFrame:
    """Replace a date-partitioned catalog table with every hit, then read back one day (pruned)."""
    hits = _hits(spark, tables_dir)
    day = _day(report_date, hits)
    replace_table(hits, table, fresh_dir(spark, table), ["date"])
    back = spark.table(table).where(F.col("date") == F.lit(day).cast("date"))
    return back.select("date", "ts", "userid", "pageid", "section", "action")


def news_text_log_load(
    spark: SparkSession, log_dir: str, table: str = "news_text_log", out_dir: str | None = None
) -> DataFrame:
    """Load text log files into a date-partitioned catalog table, which the day reports take as ``source_table``.

    A line has six fields separated by U+0001.  Invalid lines go to
    ``status=quarantine`` below ``out_dir`` with their raw bytes.  The files
    are read once; the table is switched after all rows are written.
    """
    out = out_dir or fresh_dir(spark, table)
    lines = read_text_lines(spark, log_dir).select(F.col("line").cast("binary").alias("line"))
    checked = classify_lines(lines, F.col("line"), "\u0001")
    valid = F.col("valid")
    rows = checked.select(
        "ts", "userid", "pageid", "section", "action", F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, "valid").otherwise("quarantine").alias("status"), "date",
    )
    rows.write.partitionBy("status", "date").parquet(out)
    loaded = rows.select("ts", "userid", "pageid", "section", "action", "date")
    point_table(spark, table, loaded.schema, f"{out}/status=valid", ["date"])
    return spark.table(table).select("date", "ts", "userid", "pageid", "section", "action")


def news_hits_late_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late hits arrive on the bus, per bus partition and day, and which offsets to reread for a day."""
    # Checked before redeliveries are dropped: there the filter can't be pushed into the parsing, which would repeat it for
    # every field, and only the checked times are shuffled, not the texts.
    return plan.arrival_delays(once_only(classify_messages(read_table(spark, tables_dir, "news_feed"))).where("valid"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.
# Rates use exact integer arithmetic for half-up rounding to two decimals.

LATEST_DAY_SQL = "(SELECT max(date) FROM news_access)"

DAILY_PAGE_PV_SQL = f"""
SELECT date, pageid, count(*) AS pv FROM news_access
WHERE date = {LATEST_DAY_SQL} AND action = 'view' AND pageid IS NOT NULL GROUP BY date, pageid
"""

DAILY_PAGE_UV_SQL = f"""
SELECT date, pageid,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv
FROM news_access WHERE date = {LATEST_DAY_SQL} AND action = 'view' AND pageid IS NOT NULL
GROUP BY date, pageid
"""

DAILY_SECTION_PV_SQL = f"""
SELECT date, section, count(*) AS pv FROM news_access
WHERE date = {LATEST_DAY_SQL} AND action = 'view' GROUP BY date, section
"""

DAILY_REGISTER_RATE_SQL = f"""
SELECT {LATEST_DAY_SQL} AS date, anonymous_views, registrations,
       ((200 * registrations + anonymous_views) // nullif(2 * anonymous_views, 0)) / 100 AS rate
FROM (SELECT count(*) FILTER (WHERE action = 'view' AND userid IS NULL) AS anonymous_views,
             count(*) FILTER (WHERE action = 'register') AS registrations
      FROM news_access WHERE date = {LATEST_DAY_SQL}) c
"""

DAILY_BOUNCE_RATE_SQL = f"""
SELECT {LATEST_DAY_SQL} AS date, registered_views, bounced_users,
       ((200 * bounced_users + registered_views) // nullif(2 * registered_views, 0)) / 100 AS rate
FROM (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS registered_views, count(*) FILTER (WHERE n = 1) AS bounced_users
      FROM (SELECT userid, count(*) AS n FROM news_access
            WHERE date = {LATEST_DAY_SQL} AND action = 'view' AND userid IS NOT NULL GROUP BY userid) u) c
"""

NEWS_OFFLINE_REPORT_SQL = f"""
SELECT {LATEST_DAY_SQL} AS date, anonymous_views, registrations,
       ((200 * registrations + anonymous_views) // nullif(2 * anonymous_views, 0)) / 100 AS register_rate,
       registered_views, bounced_users,
       ((200 * bounced_users + registered_views) // nullif(2 * registered_views, 0)) / 100 AS bounce_rate
FROM (SELECT CAST(coalesce(sum(v) FILTER (WHERE userid IS NULL), 0) AS BIGINT) AS anonymous_views,
             CAST(coalesce(sum(r), 0) AS BIGINT) AS registrations,
             CAST(coalesce(sum(v) FILTER (WHERE userid IS NOT NULL), 0) AS BIGINT) AS registered_views,
             count(*) FILTER (WHERE userid IS NOT NULL AND v = 1) AS bounced_users
      FROM (SELECT userid, count(*) FILTER (WHERE action = 'view') AS v,
                   count(*) FILTER (WHERE action = 'register') AS r
            FROM news_access WHERE date = {LATEST_DAY_SQL} GROUP BY userid) u) c
"""

NEWS_DAILY_METRICS_SQL = """
WITH u AS (SELECT date, userid, count(*) FILTER (WHERE action = 'view') AS v,
                  count(*) FILTER (WHERE action = 'register') AS r
           FROM news_access GROUP BY date, userid),
     d AS (SELECT date, CAST(sum(v) AS BIGINT) AS pv, count(*) FILTER (WHERE v > 0) AS uv,
                  CAST(coalesce(sum(v) FILTER (WHERE userid IS NULL), 0) AS BIGINT) AS anonymous_views,
                  CAST(sum(r) AS BIGINT) AS registrations,
                  CAST(coalesce(sum(v) FILTER (WHERE userid IS NOT NULL), 0) AS BIGINT) AS registered_views,
                  count(*) FILTER (WHERE userid IS NOT NULL AND v = 1) AS bounced_users
           FROM u GROUP BY date),
     p AS (SELECT date, count(DISTINCT pageid) AS pages FROM news_access WHERE action = 'view' GROUP BY date)
SELECT d.date, pv, uv, coalesce(pages, 0) AS pages, anonymous_views, registrations,
       ((200 * registrations + anonymous_views) // nullif(2 * anonymous_views, 0)) / 100 AS register_rate,
       registered_views, bounced_users,
       ((200 * bounced_users + registered_views) // nullif(2 * registered_views, 0)) / 100 AS bounce_rate
FROM d LEFT JOIN p ON d.date = p.date
"""

DAILY_REPORT_RERUN_SQL = f"""
SELECT date, pageid, count(*) AS pv FROM news_access
WHERE date IN ({LATEST_DAY_SQL}, {LATEST_DAY_SQL} - 1) AND action = 'view' AND pageid IS NOT NULL
GROUP BY date, pageid
"""

TOP_PAGES_PER_SECTION_SQL = """
SELECT date, section, position, pageid, pv FROM (
  SELECT date, section, pageid, pv,
         CAST(row_number() OVER (PARTITION BY date, section ORDER BY pv DESC, pageid) AS INTEGER) AS position
  FROM (SELECT date, section, pageid, count(*) AS pv FROM news_access
        WHERE action = 'view' AND pageid IS NOT NULL AND section IS NOT NULL
        GROUP BY date, section, pageid) c) r
WHERE position <= 3
"""

SECTION_DAILY_UV_SQL = """
SELECT date, section, count(*) AS pv,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv
FROM news_access WHERE action = 'view' GROUP BY date, section
"""

HOURLY_VIEWS_PROFILE_SQL = """
SELECT CAST((ts // 3600000) % 24 AS INTEGER) AS hour, section, count(*) AS pv
FROM news_access WHERE action = 'view' GROUP BY 1, 2
"""

NEWS_LOG_TABLE_LOAD_SQL = f"""
SELECT date, ts, userid, pageid, section, action FROM news_access WHERE date = {LATEST_DAY_SQL}
"""

NEWS_HITS_LATE_REPORT_SQL = VALID_HITS_SQL + """,
     d AS (SELECT topic, "partition", "offset", CAST(ts AS DATE) AS day, CAST(timezone('UTC', "timestamp") AS DATE) AS arrived,
                  epoch_us("timestamp") // 1000 - epoch_ms(ts) AS delay
           FROM hits JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM news_feed)
                USING (topic, "partition", "offset"))
SELECT topic, "partition", day, count(*) AS messages, count(*) FILTER (WHERE arrived > day) AS next_days,
       count(*) FILTER (WHERE delay > 60000) AS over_minute, count(*) FILTER (WHERE delay > 3600000) AS over_hour,
       count(*) FILTER (WHERE delay > 86400000) AS over_day, quantile_disc(delay, 0.99) AS p99_delay_ms,
       max(delay) AS max_delay_ms, min("offset") AS first_offset, max("offset") AS last_offset
FROM d GROUP BY topic, "partition", day
"""
