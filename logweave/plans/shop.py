"""Shop reports over product clicks, sale records and cross-log user sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import utc_day
from logweave.operators.affinity import top_partners
from logweave.operators.joins import bounded_broadcast, cogroup, semi_join
from logweave.operators.ranking import number_rows, rank_of_values, sort_by_group_total, top_n_per_group, top_values_per_group
from logweave.operators.sets import intersect, union_all
from logweave.workspace import checkpoint


def site_uv(hits: DataFrame) -> DataFrame:
    """Distinct non-null user names over the whole log."""
    return hits.agg(F.count_distinct("username").alias("uv"))


def category_clicks(hits: DataFrame) -> DataFrame:
    """Clicks, distinct products and distinct users per category (null category is a group)."""
    return hits.groupBy("category").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("product").alias("products"),
        F.count_distinct("username").alias("users"),
    )


def products_by_category_total(hits: DataFrame) -> DataFrame:
    """Product clicks listed category by category, busiest category first."""
    clicks = hits.where(F.col("category").isNotNull()).groupBy("category", "product").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    clicks = checkpoint(clicks)
    with_totals = sort_by_group_total(clicks, ["category"], "clicks", "category_total", "category_rank")
    ranked = number_rows(with_totals, ["category"], [F.col("clicks").desc(), F.col("product").asc()], "position")
    return ranked.select(
        "category_rank", "category", "category_total", F.col("position").cast("int"), "product", "clicks"
    )


def single_click_users(hits: DataFrame) -> DataFrame:
    """(UTC day, user) pairs with exactly one click that day, with the clicked product."""
    per_day = hits.groupBy(utc_day("ts").alias("day"), "username").agg(
        F.count(F.lit(1)).alias("_clicks"), F.min("product").alias("product")
    )
    return per_day.where(F.col("_clicks") == 1).select("day", "username", "product")


def top_values_per_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """Each category's ``n`` largest revenues as one descending list."""
    return top_values_per_group(sales, ["category"], "revenue", n, "best")


def number_sales_rows(sales: DataFrame) -> DataFrame:
    """Every sale numbered within its category by revenue (nulls last), then product."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product").asc()]
    ranked = number_rows(sales, ["category"], order, "row_no")
    return ranked.select("category", F.col("row_no").cast("int"), "product", "revenue")


def product_revenue_totals(sales: DataFrame) -> DataFrame:
    """Sales, total revenue (null if all null) and largest sale per (category, product)."""
    return sales.groupBy("category", "product").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"), F.max("revenue").alias("largest")
    )


def top_sales_by_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue sale rows per category, rows ranked as they are (never summed)."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product").asc()]
    kept = top_n_per_group(sales, ["category"], order, n)
    return kept.select("category", F.col("position").cast("int"), "product", "revenue")


def user_activity_cogroup(hits: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Per user of either log: sorted clicked products and sorted clicked adverts."""
    return cogroup(hits, ad_clicks, "username", "product", "ad_id", "products", "ad_ids")


def searcher_product_hits(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Shop clicks of users who also searched; each click kept once."""
    return semi_join(hits, searches.select("username").distinct(), ["username"])


def users_union_all(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """User names of shop clicks followed by those of searches, duplicates kept."""
    return union_all(hits.select("username"), searches.select("username"))


def users_intersect(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Distinct user names found in both logs."""
    return intersect(hits.select("username"), searches.select("username"))


def category_section_pairs(hits: DataFrame, news: DataFrame) -> DataFrame:
    """Grid of every distinct shop category with every distinct news section.

    Both sides are deduplicated first.  The sections are stored once and
    broadcast if they are few; otherwise Spark pairs the partitions.
    """
    categories = hits.where(F.col("category").isNotNull()).select("category").distinct()
    sections = news.where(F.col("section").isNotNull()).select("section").distinct()
    return categories.crossJoin(bounded_broadcast(checkpoint(sections), 10_000))


def also_clicked_products(hits: DataFrame, n: int = 5) -> DataFrame:
    """For every product the ``n`` others clicked by most of its users, for suggestions beside it."""
    return top_partners(hits, "product", "username", n).select(
        F.col("item").alias("product"), "position", F.col("other").alias("other_product"), F.col("shared").alias("shared_users")
    )


def user_activity_counts(hits: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Clicks per user and item, an item being a product or an advert; no user outgrows a row."""
    clicks = F.count(F.lit(1)).alias("clicks")
    products = hits.where(F.col("username").isNotNull()).groupBy("username", "product").agg(clicks)
    adverts = ad_clicks.where(F.col("username").isNotNull()).groupBy("username", "ad_id").agg(clicks)
    both = products.unionByName(adverts, allowMissingColumns=True)
    return both.select("username", "product", "ad_id", "clicks")


def product_clicks_and_sales(hits: DataFrame, sales: DataFrame) -> DataFrame:
    """Clicks, users, sales and revenue of every product, with its rank by clicks and by revenue.

    Both logs are reduced to one row a product before they meet.  Ranks come
    from the few distinct totals, so no task orders all products.
    """
    clicked = hits.groupBy("product").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("username").alias("users"))
    sold = sales.groupBy("product").agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))
    totals = checkpoint(clicked.join(sold, "product", "full").na.fill(0, ["clicks", "users", "sales", "revenue"]))
    for value, rank in (("clicks", "click_rank"), ("revenue", "revenue_rank")):
        totals = totals.join(rank_of_values(totals, value, rank), value)
    return totals.select("product", "clicks", "users", "sales", "revenue", "click_rank", "revenue_rank")
