"""Search log jobs over the ``search_log`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import search as plan
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir, replace_table


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def search_filter_by_params(
    spark: SparkSession, tables_dir: str, params: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Search rows passing every non-empty per-column allow-list."""
    return plan.search_filter(_searches(spark, tables_dir), params)


def keyword_daily_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and exact distinct searchers per day and keyword."""
    return plan.keyword_daily_uv(_searches(spark, tables_dir))


def approx_keyword_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct searchers per day and keyword, from HLL sketches."""
    return plan.approx_keyword_uv(_searches(spark, tables_dir))


def daily_top_keywords(
    spark: SparkSession,
    tables_dir: str,
    params: Mapping[str, Sequence[str]] | None = None,
    table: str = "daily_top_keywords",
) -> DataFrame:
    """Compute the report and replace catalog table ``table`` with it."""
    result = plan.daily_top_keywords(_searches(spark, tables_dir), params)
    replace_table(result, table, fresh_dir(spark, table))
    return spark.table(table)


def top_keywords_overall(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most searched keywords of the whole log."""
    return plan.top_keywords_overall(_searches(spark, tables_dir), n)


def keyword_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search terms with their spelling variants merged."""
    return plan.keyword_spellings(read_table(spark, tables_dir, "search_log"))


def search_click_credit(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Per keyword: searches, and the shop clicks that followed within ``minutes``."""
    return plan.search_click_credit(
        read_table(spark, tables_dir, "search_log"), read_table(spark, tables_dir, "product_hits"), minutes
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

SEARCH_FILTER_BY_PARAMS_SQL = """
SELECT * FROM search_log
WHERE city IN ('beijing') AND platform IN ('android') AND version IN ('1.0', '1.2', '1.5', '2.0')
"""

KEYWORD_DAILY_UV_SQL = """
SELECT date, keyword, count(*) AS searches, count(DISTINCT username) AS uv
FROM search_log WHERE keyword IS NOT NULL GROUP BY date, keyword
"""

DAILY_TOP_KEYWORDS_SQL = """
WITH uv AS (SELECT date, keyword, count(DISTINCT username) AS uv FROM search_log
            WHERE city IN ('beijing') AND platform IN ('android') AND version IN ('1.0', '1.2', '1.5', '2.0')
              AND keyword IS NOT NULL
            GROUP BY date, keyword),
     kept AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY uv DESC, keyword) AS INTEGER)
                                       AS position FROM uv) r WHERE position <= 3),
     days AS (SELECT date, CAST(sum(uv) AS BIGINT) AS day_total FROM kept GROUP BY date),
     ranked AS (SELECT date, day_total,
                       CAST(row_number() OVER (ORDER BY day_total DESC, date) AS INTEGER) AS day_rank FROM days)
SELECT k.date, k.keyword, k.uv, k.position, r.day_total, r.day_rank FROM kept k JOIN ranked r ON k.date = r.date
"""

TOP_KEYWORDS_OVERALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, keyword) AS INTEGER) AS position, keyword, searches
FROM (SELECT keyword, count(*) AS searches FROM search_log WHERE keyword IS NOT NULL GROUP BY keyword) c
ORDER BY searches DESC, keyword LIMIT 10
"""

KEYWORD_SPELLINGS_SQL = r"""
WITH s AS (SELECT keyword, username,
                  trim(regexp_replace(nfc_normalize(lower(keyword)), '[\t-\r \x{85}\p{Z}]+', ' ', 'g')) AS term
           FROM search_log WHERE keyword IS NOT NULL),
     n AS (SELECT term, keyword, count(*) AS n FROM s GROUP BY term, keyword),
     best AS (SELECT term, keyword FROM n
              QUALIFY row_number() OVER (PARTITION BY term ORDER BY n DESC, keyword) = 1)
SELECT best.keyword AS spelling, count(DISTINCT s.keyword) AS spellings, count(*) AS searches,
       count(DISTINCT username) AS users
FROM s JOIN best USING (term) GROUP BY best.keyword
"""

SEARCH_CLICK_CREDIT_SQL = """
WITH s AS (SELECT username, ts, min(keyword) AS keyword FROM search_log WHERE keyword IS NOT NULL GROUP BY username, ts),
     c AS (SELECT h.username, h.product, s.keyword FROM product_hits h ASOF JOIN s
           ON h.username = s.username AND h.ts >= s.ts WHERE h.ts - s.ts <= INTERVAL 30 MINUTE),
     k AS (SELECT keyword, count(*) AS clicks, count(DISTINCT username) AS users, count(DISTINCT product) AS products
           FROM c GROUP BY keyword)
SELECT n.keyword, searches, coalesce(clicks, 0) AS clicks, coalesce(users, 0) AS users, coalesce(products, 0) AS products
FROM (SELECT keyword, count(*) AS searches FROM search_log WHERE keyword IS NOT NULL GROUP BY keyword) n
LEFT JOIN k ON n.keyword = k.keyword
"""
