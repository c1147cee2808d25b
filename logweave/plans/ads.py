"""Advert click billing: blacklist flags, filtering and daily billable counts.

A click is blocked when some blacklist row has exactly its user name (case
and spaces count) with ``blocked = true``; false or null flags never block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import anti_join_flagged, bounded_broadcast


def blocked_users(blacklist: DataFrame) -> DataFrame:
    """Distinct names that at least one true row blocks."""
    return blacklist.where(F.col("blocked") == F.lit(True)).select("username").distinct()


def ad_clicks_with_flag(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Every click with its user's blacklist flag(s); unlisted users get null."""
    return clicks.join(bounded_broadcast(blacklist), "username", "left").select(
        "ts", "date", "username", "ad_id", "blocked"
    )


def blacklist_filter(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks that may be billed, unchanged; works on a batch or a streaming ``clicks``."""
    return anti_join_flagged(clicks, bounded_broadcast(blocked_users(blacklist)).withColumn("blocked", F.lit(True)),
                             "username", "blocked").select(*clicks.columns)


def billable_ad_clicks_daily(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per (date, ad_id): billable clicks and clicks stopped by the blacklist."""
    blocked = bounded_broadcast(blocked_users(blacklist).withColumn("_blocked", F.lit(True)))
    flagged = clicks.join(blocked, "username", "left")
    is_blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    return flagged.groupBy("date", "ad_id").agg(
        F.count_if(~is_blocked).alias("billable"), F.count_if(is_blocked).alias("blocked")
    )


def distinct_ad_clicks(clicks: DataFrame) -> DataFrame:
    """One row per distinct combination of the four click columns."""
    return clicks.select("ts", "date", "username", "ad_id").distinct()


def frequent_ad_clickers(clicks: DataFrame, min_clicks: int = 3) -> DataFrame:
    """(date, user, advert) with at least ``min_clicks`` clicks that day: candidates for the blacklist."""
    counted = clicks.where(F.col("username").isNotNull()).groupBy("date", "username", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return counted.where(F.col("clicks") >= min_clicks)


def ad_click_bursts(clicks: DataFrame, seconds: int = 60, min_clicks: int = 2) -> DataFrame:
    """Every (user, advert, time) at which a user's clicks on one advert reach ``min_clicks`` within ``seconds``.

    The clicks are counted back from each click's own time, so a burst may
    cross a full minute.  ``first_click`` is the earliest one counted.
    """
    micros = F.unix_micros("ts")
    recent = Window.partitionBy("username", "ad_id").orderBy(micros).rangeBetween(1 - seconds * 1_000_000, 0)
    counted = clicks.where(F.col("username").isNotNull()).select(
        "username", "ad_id", F.min("ts").over(recent).alias("first_click"), F.col("ts").alias("last_click"),
        F.count(F.lit(1)).over(recent).alias("clicks"),
    )
    return counted.where(F.col("clicks") >= min_clicks).distinct()
