"""News-site reports over hits ``(date, ts, userid, pageid, section, action)``.

A view is a row whose action is exactly ``view``; a registration is exactly
``register``.  Anonymous visitors (null ``userid``) count together as one
visitor in visitor counts.  Rates are rounded half up to two decimals and
are null on a zero denominator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import rate_half_up, utc_day
from logweave.operators.aggregates import visitors
from logweave.operators.ranking import number_rows, top_n_per_group
from logweave.workspace import checkpoint

VIEW = "view"
REGISTER = "register"
#: Delays of bus messages that are counted, in milliseconds.
DELAYS = {"over_minute": 60_000, "over_hour": 3_600_000, "over_day": 86_400_000}


def is_view() -> Column:
    """A view: action exactly ``view`` (case and spaces count)."""
    return F.col("action") == F.lit(VIEW)


def is_registration() -> Column:
    """A registration: action exactly ``register``."""
    return F.col("action") == F.lit(REGISTER)


def one_day(hits: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Rows logged on ``report_date`` (a filter Spark pushes into the scan or prunes by partition)."""
    return hits.where(F.col("date") == F.lit(report_date).cast("date"))


def page_pv(day_hits: DataFrame) -> DataFrame:
    """Views per non-null page."""
    views = day_hits.where(is_view() & F.col("pageid").isNotNull())
    return views.groupBy("date", "pageid").agg(F.count(F.lit(1)).alias("pv"))


def page_uv(day_hits: DataFrame) -> DataFrame:
    """Distinct viewers per non-null page, all anonymous viewers counting as one."""
    views = day_hits.where(is_view() & F.col("pageid").isNotNull())
    return views.groupBy("date", "pageid").agg(visitors("userid").alias("uv"))


def section_pv(day_hits: DataFrame) -> DataFrame:
    """Views per section as stored (null section is a group)."""
    return day_hits.where(is_view()).groupBy("date", "section").agg(F.count(F.lit(1)).alias("pv"))


def register_rate(day_hits: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Registrations per anonymous view for one day; always exactly one row."""
    out = day_hits.agg(
        F.count_if(is_view() & F.col("userid").isNull()).alias("anonymous_views"),
        F.count_if(is_registration()).alias("registrations"),
    )
    return out.select(
        F.lit(report_date).cast("date").alias("date"),
        "anonymous_views",
        "registrations",
        rate_half_up("registrations", "anonymous_views").alias("rate"),
    )


def bounce_rate(day_hits: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Users with exactly one registered view, divided by registered views; one row."""
    per_user = day_hits.where(is_view() & F.col("userid").isNotNull()).groupBy("userid").agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = per_user.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("registered_views"),
        F.count_if(F.col("_n") == 1).alias("bounced_users"),
    )
    return out.select(
        F.lit(report_date).cast("date").alias("date"),
        "registered_views",
        "bounced_users",
        rate_half_up("bounced_users", "registered_views").alias("rate"),
    )


def day_summary(day_hits: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Register and bounce figures of one day from a single per-user aggregate."""
    per_user = day_hits.groupBy("userid").agg(
        F.count_if(is_view()).alias("_views"), F.count_if(is_registration()).alias("_regs")
    )
    return day_summary_from_users(per_user, report_date)


def day_summary_from_users(per_user: DataFrame, report_date: str | dt.date) -> DataFrame:
    """The one-row day summary from per-user ``_views`` and ``_regs`` counts (null user = anonymous)."""
    known = F.col("userid").isNotNull()
    out = per_user.agg(
        F.coalesce(F.sum(F.when(~known, F.col("_views"))), F.lit(0)).cast("bigint").alias("anonymous_views"),
        F.coalesce(F.sum("_regs"), F.lit(0)).cast("bigint").alias("registrations"),
        F.coalesce(F.sum(F.when(known, F.col("_views"))), F.lit(0)).cast("bigint").alias("registered_views"),
        F.count_if(known & (F.col("_views") == 1)).alias("bounced_users"),
    )
    return out.select(
        F.lit(report_date).cast("date").alias("date"),
        "anonymous_views",
        "registrations",
        rate_half_up("registrations", "anonymous_views").alias("register_rate"),
        "registered_views",
        "bounced_users",
        rate_half_up("bounced_users", "registered_views").alias("bounce_rate"),
    )


def daily_metrics(hits: DataFrame) -> DataFrame:
    """All five daily metrics for every logged date.

    A (date, user, page) aggregate of view and registration counts feeds
    two branches: per (date, user) for visitors, bounces and the two rates,
    and per date for distinct pages.  Each branch reads only the four columns
    it needs, and the page branch's filter is pushed into its scan.
    """
    base = hits.groupBy("date", "userid", "pageid").agg(
        F.count_if(is_view()).alias("_views"), F.count_if(is_registration()).alias("_regs")
    )
    per_user = base.groupBy("date", "userid").agg(F.sum("_views").alias("_views"), F.sum("_regs").alias("_regs"))
    known = F.col("userid").isNotNull()
    users = per_user.groupBy("date").agg(
        F.sum("_views").cast("bigint").alias("pv"),
        F.count_if(F.col("_views") > 0).alias("uv"),
        F.coalesce(F.sum(F.when(~known, F.col("_views"))), F.lit(0)).cast("bigint").alias("anonymous_views"),
        F.sum("_regs").cast("bigint").alias("registrations"),
        F.coalesce(F.sum(F.when(known, F.col("_views"))), F.lit(0)).cast("bigint").alias("registered_views"),
        F.count_if(known & (F.col("_views") == 1)).alias("bounced_users"),
    )
    pages = (
        base.where((F.col("_views") > 0) & F.col("pageid").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("pageid").alias("pages"))
    )
    out = users.join(pages, "date", "left")
    return out.select(
        "date",
        "pv",
        "uv",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        "anonymous_views",
        "registrations",
        rate_half_up("registrations", "anonymous_views").alias("register_rate"),
        "registered_views",
        "bounced_users",
        rate_half_up("bounced_users", "registered_views").alias("bounce_rate"),
    )


def top_pages_per_section(hits: DataFrame, n: int = 3) -> DataFrame:
    """Per (date, section): the ``n`` most viewed pages, ties by smaller page id."""
    views = hits.where(is_view() & F.col("pageid").isNotNull() & F.col("section").isNotNull())
    counted = views.groupBy("date", "section", "pageid").agg(F.count(F.lit(1)).alias("pv"))
    kept = top_n_per_group(counted, ["date", "section"], [F.col("pv").desc(), F.col("pageid").asc()], n)
    return kept.select("date", "section", F.col("position").cast("int"), "pageid", "pv")


def approx_page_uv(hits: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (date, page): distinct viewers estimated with a mergeable HLL sketch.

    The anonymous visitor is added exactly, as one more visitor when the page
    had any anonymous view.
    """
    views = hits.where(is_view() & F.col("pageid").isNotNull())
    out = views.groupBy("date", "pageid").agg(
        F.hll_sketch_agg("userid", lg_config_k).alias("_sketch"),
        F.max(F.when(F.col("userid").isNull(), 1).otherwise(0)).alias("_anon"),
    )
    return out.select("date", "pageid", (F.hll_sketch_estimate("_sketch") + F.col("_anon")).alias("uv_estimate"))


def section_daily_uv(hits: DataFrame) -> DataFrame:
    """Per (date, section): views and distinct viewers, anonymous viewers counting as one."""
    views = hits.where(is_view())
    return views.groupBy("date", "section").agg(
        F.count(F.lit(1)).alias("pv"), visitors("userid").alias("uv")
    )


def hourly_views_profile(hits: DataFrame) -> DataFrame:
    """Views per UTC hour of day (0-23, from the event time) and section, over the whole log."""
    hour = (F.floor(F.col("ts") / 3_600_000) % 24).cast("int")
    return hits.where(is_view()).groupBy(hour.alias("hour"), "section").agg(F.count(F.lit(1)).alias("pv"))


def daily_page_sketches(hits: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (date, page): views, an HLL sketch of known viewers and an anonymous flag.

    Stored once, these roll up to any range of days without rereading the log.
    """
    views = hits.where(is_view() & F.col("pageid").isNotNull())
    return views.groupBy("date", "pageid").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_agg("userid", lg_config_k).alias("sketch"),
        F.max(F.when(F.col("userid").isNull(), 1).otherwise(0)).alias("anonymous"),
    )


def page_uv_rollup(sketches: DataFrame) -> DataFrame:
    """Per page over all stored days: days seen, views and estimated distinct viewers."""
    rolled = sketches.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("pv").cast("bigint").alias("pv"),
        F.hll_union_agg("sketch").alias("_s"),
        F.max("anonymous").alias("_a"),
    )
    return rolled.select("pageid", "days", "pv", (F.hll_sketch_estimate("_s") + F.col("_a")).alias("uv_estimate"))


def hourly_section_sketches(hits: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (logged date, event hour, section): views, an HLL sketch of known viewers and an anonymous flag."""
    views = hits.where(is_view())
    hour = F.timestamp_millis(F.floor(F.col("ts") / 3_600_000) * 3_600_000).alias("hour")
    return views.groupBy("date", hour, "section").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_agg("userid", lg_config_k).alias("sketch"),
        F.max(F.when(F.col("userid").isNull(), 1).otherwise(0)).alias("anonymous"),
    )


def daily_section_rollup(sketches: DataFrame) -> DataFrame:
    """Hourly section sketches merged to (date, section): views and estimated distinct viewers."""
    rolled = sketches.groupBy("date", "section").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.hll_union_agg("sketch").alias("_s"), F.max("anonymous").alias("_a")
    )
    return rolled.select("date", "section", "pv", (F.hll_sketch_estimate("_s") + F.col("_a")).alias("uv_estimate"))


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Delay between event and arrival, per bus partition and UTC day of the event.

    ``p99_delay_ms`` is exact: messages are numbered by delay within their
    group without bringing a group together.
    """
    group = ["topic", "partition", "day"]
    delay, arrived = F.unix_millis("timestamp") - F.unix_millis("ts"), utc_day("timestamp")
    day = utc_day("ts").alias("day")
    late = checkpoint(messages.select("topic", "partition", day, "offset", arrived.alias("arrived"), delay.alias("delay")))
    report = late.groupBy(*group).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("arrived") > F.col("day")).alias("next_days"),
        *[F.count_if(F.col("delay") > ms).alias(name) for name, ms in DELAYS.items()],
        F.max("delay").alias("max_delay_ms"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    numbered = number_rows(late.select(*group, "delay"), group, ["delay"])
    at = F.expr("row_no = (99 * messages + 99) div 100")
    return report.join(numbered, group).where(at).select(
        *group, "messages", "next_days", *DELAYS, F.col("delay").alias("p99_delay_ms"), "max_delay_ms",
        "first_offset", "last_offset",
    )
