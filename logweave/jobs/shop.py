"""Shop jobs over ``product_hits``, ``shop_revenue``, ``ad_clicks``, ``search_log`` and ``news_access``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import shop as plan
from logweave.sources.catalog import load_table
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir, replace_table


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_hits")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_revenue")


def site_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the whole shop click log."""
    return plan.site_uv(_hits(spark, tables_dir))


def category_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, distinct products and distinct users per category."""
    return plan.category_clicks(_hits(spark, tables_dir))


def products_by_category_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product clicks listed category by category, busiest category first."""
    return plan.products_by_category_total(_hits(spark, tables_dir))


def single_click_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with exactly one click on a UTC day, with that click's product."""
    return plan.single_click_users(_hits(spark, tables_dir))


def top_values_per_category(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each category's three largest sale revenues as one descending list."""
    return plan.top_values_per_category(_sales(spark, tables_dir), n)


def number_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale numbered within its category by revenue, then product."""
    return plan.number_sales_rows(_sales(spark, tables_dir))


def product_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, total and largest revenue per product and category."""
    return plan.product_revenue_totals(_sales(spark, tables_dir))


def top_sales_by_category(
    spark: SparkSession, tables_dir: str, n: int = 3, sales_table: str = "sales", result_table: str = "top_sales"
) -> DataFrame:
    """Reload the sales catalog table from the sale records, rank it, replace the result table."""
    sales = load_table(spark, sales_table, _sales(spark, tables_dir), fresh_dir(spark, sales_table))
    replace_table(plan.top_sales_by_category(sales, n), result_table, fresh_dir(spark, result_table))
    return spark.table(result_table)


def user_activity_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, all clicked products and all clicked adverts, side by side."""
    return plan.user_activity_cogroup(_hits(spark, tables_dir), read_table(spark, tables_dir, "ad_clicks"))


def also_clicked_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The products most often clicked by the same users, for every product."""
    return plan.also_clicked_products(_hits(spark, tables_dir), n)


def user_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each user clicked each product and advert, a row an item."""
    return plan.user_activity_counts(_hits(spark, tables_dir), read_table(spark, tables_dir, "ad_clicks"))


def product_clicks_and_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and sales of every product side by side, to find what is viewed but not sold."""
    return plan.product_clicks_and_sales(_hits(spark, tables_dir), _sales(spark, tables_dir))


def searcher_product_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop clicks by users who also searched in the app."""
    return plan.searcher_product_hits(_hits(spark, tables_dir), read_table(spark, tables_dir, "search_log"))


def users_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names of shop clicks followed by those of searches, duplicates kept."""
    return plan.users_union_all(_hits(spark, tables_dir), read_table(spark, tables_dir, "search_log"))


def users_intersect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users present in both the shop click log and the search log."""
    return plan.users_intersect(_hits(spark, tables_dir), read_table(spark, tables_dir, "search_log"))


def category_section_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shop category paired with every news section."""
    return plan.category_section_pairs(_hits(spark, tables_dir), read_table(spark, tables_dir, "news_access"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

SITE_UV_SQL = "SELECT count(DISTINCT username) AS uv FROM product_hits"

CATEGORY_CLICKS_SQL = """
SELECT category, count(*) AS clicks, count(DISTINCT product) AS products, count(DISTINCT username) AS users
FROM product_hits GROUP BY category
"""

PRODUCTS_BY_CATEGORY_TOTAL_SQL = """
WITH c AS (SELECT category, product, count(*) AS clicks FROM product_hits
           WHERE category IS NOT NULL GROUP BY category, product),
     t AS (SELECT category, CAST(sum(clicks) AS BIGINT) AS category_total FROM c GROUP BY category),
     r AS (SELECT category, category_total,
                  CAST(row_number() OVER (ORDER BY category_total DESC, category) AS INTEGER) AS category_rank FROM t)
SELECT r.category_rank, c.category, r.category_total,
       CAST(row_number() OVER (PARTITION BY c.category ORDER BY c.clicks DESC, c.product) AS INTEGER) AS position,
       c.product, c.clicks
FROM c JOIN r ON c.category = r.category
"""

SINGLE_CLICK_USERS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, username, min(product) AS product
FROM product_hits GROUP BY 1, 2 HAVING count(*) = 1
"""

TOP_VALUES_PER_CATEGORY_SQL = """
SELECT category,
       coalesce(list_slice(list(revenue ORDER BY revenue DESC) FILTER (WHERE revenue IS NOT NULL), 1, 3),
                CAST([] AS BIGINT[])) AS best
FROM shop_revenue GROUP BY category
"""

NUMBER_SALES_ROWS_SQL = """
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product) AS INTEGER) AS row_no,
       product, revenue
FROM shop_revenue
"""

PRODUCT_REVENUE_TOTALS_SQL = """
SELECT category, product, count(*) AS sales, CAST(sum(revenue) AS BIGINT) AS revenue, max(revenue) AS largest
FROM shop_revenue GROUP BY category, product
"""

TOP_SALES_BY_CATEGORY_SQL = """
SELECT category, position, product, revenue FROM (
  SELECT category, product, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product) AS INTEGER) AS position
  FROM shop_revenue) ranked
WHERE position <= 3
"""

USER_ACTIVITY_COGROUP_SQL = """
WITH p AS (SELECT username, list(product ORDER BY product) AS products FROM product_hits
           WHERE username IS NOT NULL GROUP BY username),
     a AS (SELECT username, list(ad_id ORDER BY ad_id) AS ad_ids FROM ad_clicks
           WHERE username IS NOT NULL GROUP BY username)
SELECT coalesce(p.username, a.username) AS username,
       coalesce(p.products, CAST([] AS VARCHAR[])) AS products,
       coalesce(a.ad_ids, CAST([] AS BIGINT[])) AS ad_ids
FROM p FULL OUTER JOIN a ON p.username = a.username
"""

SEARCHER_PRODUCT_HITS_SQL = """
SELECT ts, username, product, category FROM product_hits
WHERE username IN (SELECT username FROM search_log)
"""

USERS_UNION_ALL_SQL = "SELECT username FROM product_hits UNION ALL SELECT username FROM search_log"

USERS_INTERSECT_SQL = "SELECT username FROM product_hits INTERSECT SELECT username FROM search_log"

CATEGORY_SECTION_PAIRS_SQL = """
SELECT c.category, s.section
FROM (SELECT DISTINCT category FROM product_hits WHERE category IS NOT NULL) c
CROSS JOIN (SELECT DISTINCT section FROM news_access WHERE section IS NOT NULL) s
"""

ALSO_CLICKED_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT username, product FROM product_hits WHERE username IS NOT NULL AND product IS NOT NULL),
     shared AS (SELECT a.product, b.product AS other_product, count(*) AS shared_users
                FROM c a JOIN c b USING (username) WHERE a.product <> b.product GROUP BY a.product, b.product),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY shared_users DESC, other_product) AS INTEGER)
                          AS position FROM shared)
SELECT product, position, other_product, shared_users FROM ranked WHERE position <= 5
"""

USER_ACTIVITY_COUNTS_SQL = """
SELECT username, product, CAST(NULL AS BIGINT) AS ad_id, count(*) AS clicks
FROM product_hits WHERE username IS NOT NULL GROUP BY username, product
UNION ALL
SELECT username, NULL, ad_id, count(*) FROM ad_clicks WHERE username IS NOT NULL GROUP BY username, ad_id
"""

PRODUCT_CLICKS_AND_SALES_SQL = """
WITH c AS (SELECT product, count(*) AS clicks, count(DISTINCT username) AS users FROM product_hits GROUP BY product),
     s AS (SELECT product, count(*) AS sales, sum(revenue) AS revenue FROM shop_revenue GROUP BY product),
     t AS (SELECT product, coalesce(clicks, 0) AS clicks, coalesce(users, 0) AS users, coalesce(sales, 0) AS sales,
                  CAST(coalesce(revenue, 0) AS BIGINT) AS revenue FROM c FULL JOIN s USING (product))
SELECT *, rank() OVER (ORDER BY clicks DESC) AS click_rank, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM t
"""
