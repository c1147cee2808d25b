"""Advert billing jobs over ``ad_clicks`` and ``blacklist``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import ads as plan
from logweave.sources.tables import read_table


def ad_clicks_with_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad click with its user's blacklist flag (null when unlisted)."""
    return plan.ad_clicks_with_flag(read_table(spark, tables_dir, "ad_clicks"), read_table(spark, tables_dir, "blacklist"))


def billable_ad_clicks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and advert: billable clicks and clicks stopped by the blacklist."""
    return plan.billable_ad_clicks_daily(
        read_table(spark, tables_dir, "ad_clicks"), read_table(spark, tables_dir, "blacklist")
    )


def distinct_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad click log without exact repeated rows."""
    return plan.distinct_ad_clicks(read_table(spark, tables_dir, "ad_clicks"))


def frequent_ad_clickers(spark: SparkSession, tables_dir: str, min_clicks: int = 3) -> DataFrame:
    """Users clicking one advert at least ``min_clicks`` times in a day."""
    return plan.frequent_ad_clickers(read_table(spark, tables_dir, "ad_clicks"), min_clicks)


def ad_click_bursts(spark: SparkSession, tables_dir: str, seconds: int = 60, min_clicks: int = 2) -> DataFrame:
    """Users clicking one advert at least ``min_clicks`` times within ``seconds`` (double clicks and bursts)."""
    return plan.ad_click_bursts(read_table(spark, tables_dir, "ad_clicks"), seconds, min_clicks)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

AD_CLICKS_WITH_FLAG_SQL = """
SELECT c.ts, c.date, c.username, c.ad_id, b.blocked
FROM ad_clicks c LEFT JOIN blacklist b ON c.username = b.username
"""

BILLABLE_AD_CLICKS_DAILY_SQL = """
WITH bl AS (SELECT DISTINCT username FROM blacklist WHERE blocked)
SELECT c.date, c.ad_id,
       count(*) FILTER (WHERE bl.username IS NULL) AS billable,
       count(*) FILTER (WHERE bl.username IS NOT NULL) AS blocked
FROM ad_clicks c LEFT JOIN bl ON c.username = bl.username
GROUP BY c.date, c.ad_id
"""

DISTINCT_AD_CLICKS_SQL = "SELECT DISTINCT ts, date, username, ad_id FROM ad_clicks"

BLACKLIST_FILTER_SQL = """
SELECT ts, date, username, ad_id FROM ad_clicks c
WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.username = c.username AND b.blocked)
"""

FREQUENT_AD_CLICKERS_SQL = """
SELECT date, username, ad_id, count(*) AS clicks FROM ad_clicks
WHERE username IS NOT NULL GROUP BY date, username, ad_id HAVING count(*) >= 3
"""

AD_CLICK_BURSTS_SQL = """
WITH counted AS (
  SELECT username, ad_id, timezone('UTC', min(ts) OVER recent) AS first_click, timezone('UTC', ts) AS last_click,
         count(*) OVER recent AS clicks
  FROM ad_clicks WHERE username IS NOT NULL
  WINDOW recent AS (PARTITION BY username, ad_id ORDER BY epoch_us(ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW))
SELECT DISTINCT * FROM counted WHERE clicks >= 2
"""

AD_CHARGES_RUNNING_SQL = """
SELECT ad_id, count(*) AS charged FROM (SELECT DISTINCT ts, date, username, ad_id FROM ad_clicks) c
WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.username = c.username AND b.blocked) GROUP BY ad_id
"""
