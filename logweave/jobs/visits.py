"""Jobs on visitor behaviour over the whole news log: visits, return rates and page trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.jobs.news import latest_date
from logweave.plans import visits as plan
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir


def visit_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each registered visitor's visits: times, views, pages seen, entry and exit page."""
    return plan.visit_sessions(read_table(spark, tables_dir, "news_access"), gap_minutes)


def page_pv_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of every page day by day, with its seven-day total and the change to the week before."""
    hits = read_table(spark, tables_dir, "news_access")
    return plan.page_pv_trend(hits, latest_date(hits))


def returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day return one, two or more days later."""
    hits = read_table(spark, tables_dir, "news_access")
    return plan.returning_visitors(hits, latest_date(hits))


def page_transitions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Where readers go next from every page, and how often they leave there."""
    return plan.page_transitions(read_table(spark, tables_dir, "news_access"), gap_minutes)


def active_visitors(
    spark: SparkSession, tables_dir: str, report_date: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Exact daily, weekly and monthly visitors of the site and each section.

    The visitors of ``report_date`` are added to the bitmaps in ``store_dir``,
    so a nightly run reads one day of the log; without a date all days are
    added.  Adding a day again replaces it.
    """
    hits = read_table(spark, tables_dir, "news_access")
    if report_date is not None:
        hits = hits.where(F.col("date") == F.lit(report_date).cast("date"))
    store, bitmaps = store_dir or fresh_dir(spark, "visitor-bitmaps"), plan.visitor_bitmaps(hits)
    spread = bitmaps.repartition("date", F.pmod("bucket", F.lit(16)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(store)
    stored = spark.read.schema(bitmaps.schema).parquet(store)
    return plan.visitors_in_days(stored, {"day_visitors": 1, "week_visitors": 7, "month_visitors": 30})


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

VISIT_SESSIONS_SQL = """
WITH v AS (SELECT userid, ts, pageid FROM news_access WHERE action = 'view' AND userid IS NOT NULL),
     t AS (SELECT DISTINCT userid, ts FROM v),
     m AS (SELECT userid, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS s
           FROM t),
     n AS (SELECT userid, ts, CAST(sum(s) OVER (PARTITION BY userid ORDER BY ts) AS BIGINT) AS visit_no FROM m),
     j AS (SELECT v.*, visit_no, min(ts) OVER visit AS start_ts, max(ts) OVER visit AS end_ts
           FROM v JOIN n USING (userid, ts) WINDOW visit AS (PARTITION BY userid, visit_no))
SELECT userid, visit_no, start_ts, end_ts, count(*) AS views, count(DISTINCT pageid) AS pages,
       min(pageid) FILTER (WHERE ts = start_ts) AS entry_page, min(pageid) FILTER (WHERE ts = end_ts) AS exit_page
FROM j GROUP BY userid, visit_no, start_ts, end_ts
"""

PAGE_PV_TREND_SQL = """
WITH daily AS (SELECT pageid, date, count(*) AS pv FROM news_access
               WHERE action = 'view' AND pageid IS NOT NULL GROUP BY pageid, date),
     days AS (SELECT pageid, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM news_access), INTERVAL 1 DAY))
                                  AS DATE) AS date FROM daily GROUP BY pageid),
     filled AS (SELECT pageid, date, coalesce(pv, 0) AS pv FROM days LEFT JOIN daily USING (pageid, date))
SELECT pageid, date, pv, CAST(sum(pv) OVER week AS BIGINT) AS week_pv,
       CAST(sum(pv) OVER week - coalesce(sum(pv) OVER earlier, 0) AS BIGINT) AS week_change
FROM filled
WINDOW week AS (PARTITION BY pageid ORDER BY date ROWS 6 PRECEDING),
       earlier AS (PARTITION BY pageid ORDER BY date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
"""

RETURNING_VISITORS_SQL = """
WITH seen AS (SELECT DISTINCT userid, date FROM news_access WHERE action = 'view' AND userid IS NOT NULL),
     first_seen AS (SELECT userid, min(date) AS cohort FROM seen GROUP BY userid),
     sizes AS (SELECT cohort, count(*) AS visitors FROM first_seen GROUP BY cohort),
     days AS (SELECT cohort, visitors, CAST(unnest(range((SELECT max(date) FROM news_access) - cohort + 1)) AS INTEGER) AS day_no
              FROM sizes),
     back AS (SELECT cohort, date - cohort AS day_no, count(*) AS returned
              FROM seen JOIN first_seen USING (userid) GROUP BY cohort, date - cohort)
SELECT d.cohort, d.day_no, visitors, coalesce(returned, 0) AS returned,
       ((200 * coalesce(returned, 0) + visitors) // (2 * visitors)) / 100 AS rate
FROM days d LEFT JOIN back b ON b.cohort = d.cohort AND b.day_no = d.day_no
"""

PAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT userid, ts, pageid FROM news_access
           WHERE action = 'view' AND userid IS NOT NULL AND pageid IS NOT NULL),
     n AS (SELECT userid, pageid, CASE WHEN lead(ts) OVER w - ts <= 1800000 THEN lead(pageid) OVER w END AS next_page
           FROM v WINDOW w AS (PARTITION BY userid ORDER BY ts, pageid))
SELECT pageid, next_page, count(*) AS moves, count(DISTINCT userid) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY pageid) AS share
FROM n GROUP BY pageid, next_page
"""

ACTIVE_VISITORS_SQL = """
WITH days AS (SELECT DISTINCT date AS day FROM news_access),
     v AS (SELECT date, NULL AS section, userid FROM news_access WHERE action = 'view'
           UNION ALL
           SELECT date, section, userid FROM news_access WHERE action = 'view' AND section IS NOT NULL),
     r AS (SELECT day, section, day - date AS age, coalesce(CAST(userid AS VARCHAR), 'anonymous') AS visitor
           FROM days JOIN v ON date BETWEEN day - 29 AND day)
SELECT day AS date, section, count(DISTINCT visitor) FILTER (WHERE age < 1) AS day_visitors,
       count(DISTINCT visitor) FILTER (WHERE age < 7) AS week_visitors, count(DISTINCT visitor) AS month_visitors
FROM r GROUP BY day, section
"""
