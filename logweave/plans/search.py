"""Search log reports: keyword visitors per day, daily top keywords, overall top keywords."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.operators.filters import filter_by_params
from logweave.operators.ranking import top_k, top_n_per_group

#: Default allow-lists of the daily top keyword report.
DEFAULT_SEARCH_PARAMS: dict[str, list[str]] = {
    "city": ["beijing"],
    "platform": ["android"],
    "version": ["1.0", "1.2", "1.5", "2.0"],
}


def search_filter(searches: DataFrame, params: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows passing every non-empty allow-list (exact text; null never matches)."""
    return filter_by_params(searches, DEFAULT_SEARCH_PARAMS if params is None else params)


def keyword_daily_uv(searches: DataFrame) -> DataFrame:
    """Searches and exact distinct searchers per (date, keyword); null keywords left out."""
    return (
        searches.where(F.col("keyword").isNotNull())
        .groupBy("date", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("username").alias("uv"))
    )


def approx_keyword_uv(searches: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct searchers per (date, keyword) estimated with a mergeable HLL sketch."""
    return (
        searches.where(F.col("keyword").isNotNull())
        .groupBy("date", "keyword")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_config_k)).alias("uv_estimate"))
    )


def daily_top_keywords(
    searches: DataFrame, params: Mapping[str, Sequence[str]] | None = None, n: int = 3
) -> DataFrame:
    """Per day, the ``n`` keywords with most distinct searchers, and days ranked by their top total."""
    passing = search_filter(searches, params).where(F.col("keyword").isNotNull())
    uv = passing.groupBy("date", "keyword").agg(F.count_distinct("username").alias("uv"))
    kept = top_n_per_group(uv, ["date"], [F.col("uv").desc(), F.col("keyword").asc()], n)
    # At most n rows a day are left, few enough to rank the days in one task.
    totals = kept.withColumn("day_total", F.sum("uv").over(Window.partitionBy("date")))
    by_total = Window.orderBy(F.col("day_total").desc(), F.col("date").asc())
    return totals.withColumn("day_rank", F.dense_rank().over(by_total)).select(
        "date",
        "keyword",
        "uv",
        F.col("position").cast("int"),
        "day_total",
        F.col("day_rank").cast("int"),
    )


def top_keywords_overall(searches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keywords with most searches, ties by keyword, with positions."""
    counted = searches.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches")
    )
    out = top_k(counted, [F.col("searches").desc(), F.col("keyword").asc()], n)
    return out.select(F.col("position").cast("int"), "keyword", "searches")


#: Runs of characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def search_term(keyword: str) -> str:
    """What spelling variants have in common: no letter case, canonical characters, single inner spaces."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", keyword).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@F.arrow_udf(StringType())
def _search_terms(keywords: pa.Array) -> pa.Array:
    return pa.array(map(search_term, keywords.to_pylist()), pa.string())


def keyword_spellings(searches: DataFrame) -> DataFrame:
    """One row per search term, whatever its case and spacing: commonest spelling, spellings, searches and users."""
    counted = searches.where(F.col("keyword").isNotNull()).groupBy("keyword", "username").agg(
        F.count(F.lit(1)).alias("_n")
    )
    named = counted.withColumn("_term", _search_terms("keyword"))
    spellings = named.groupBy("_term", "keyword").agg(F.sum("_n").alias("_n"))
    terms = spellings.groupBy("_term").agg(
        F.min(F.struct(-F.col("_n"), "keyword"))["keyword"].alias("spelling"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("searches"),
    )
    users = named.groupBy("_term").agg(F.count_distinct("username").alias("users"))
    return terms.join(users, "_term").select("spelling", "spellings", "searches", "users")


def search_click_credit(searches: DataFrame, hits: DataFrame, minutes: int = 30) -> DataFrame:
    """Credit each shop click to its user's latest search at most ``minutes`` before; totals per keyword.

    Time is cut into slots as long as the window, and a search is placed in
    its own slot and the next one.  A click then finds its search within one
    slot of one user, so busy users are spread over many tasks.
    """
    window = minutes * 60_000_000
    worded = searches.where(F.col("keyword").isNotNull())
    asked = worded.groupBy("username", F.unix_micros("ts").alias("at")).agg(F.min("keyword").alias("keyword"))
    slot = F.expr(f"cast(floor(at / {window}) as bigint)")
    asked = asked.select(
        "username", "at", F.explode(F.array(slot, slot + 1)).alias("slot"), F.struct("at", "keyword").alias("search"),
        F.lit(None).cast("string").alias("product"), F.lit(False).alias("is_click"),
    )
    clicked = hits.where(F.col("username").isNotNull()).select("username", F.unix_micros("ts").alias("at"), "product")
    clicked = clicked.select(
        "username", "at", slot.alias("slot"), F.lit(None).cast(asked.schema["search"].dataType).alias("search"),
        "product", F.lit(True).alias("is_click"),
    )
    before = Window.partitionBy("username", "slot").orderBy("at", "is_click").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(clicked).withColumn("search", F.last("search", ignorenulls=True).over(before))
    credited = found.where(F.col("is_click") & (F.col("at") - F.col("search.at") <= window)).groupBy(
        F.col("search.keyword").alias("keyword")
    ).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("username").alias("users"),
        F.count_distinct("product").alias("products"),
    )
    counted = worded.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))
    return counted.join(credited, "keyword", "left").select(
        "keyword", "searches", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("clicks", "users", "products")]
    )
