"""How the news site's visitors behave over time: visits, return rates and page trends.

Input are news hits ``(date, ts, userid, pageid, section, action)``; a view
is a row whose action is exactly ``view``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.values import rate_half_up
from logweave.plans.news import is_view

DAY_MILLIS = 86_400_000


def _starts_visit(start: Column, end_before: Column, gap_millis: int) -> Column:
    """True for the first row of a user and after a pause longer than the gap (an overflow is one)."""
    return F.coalesce(F.try_subtract(start, end_before) > gap_millis, F.lit(True)).cast("int")


def visit_sessions(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every registered visitor's page views as visits, parted by pauses longer than ``gap_minutes``.

    Views are first joined to stretches within one day, then a user's
    stretches to visits, so a crawler's views are spread over as many tasks
    as it has days.
    """
    gap = gap_minutes * 60_000
    views = hits.where(is_view() & F.col("userid").isNotNull()).select("userid", "ts", "pageid")
    views = views.withColumn("_day", F.expr(f"ts div {DAY_MILLIS}"))
    in_day = Window.partitionBy("userid", "_day").orderBy("ts")
    marked = views.withColumn("_new", _starts_visit(F.col("ts"), F.lag("ts").over(in_day), gap))
    no_page = F.col("pageid").isNull()
    # Of the rows at one time, the smallest known page counts; ~ turns the order around for the last one.
    entry = F.min(F.struct("ts", no_page, "pageid"))["pageid"]
    exit_ = F.bitwise_not(F.max(F.struct("ts", ~no_page, F.bitwise_not("pageid").alias("page")))["page"])
    stretches = (
        marked.withColumn("_stretch", F.sum("_new").over(in_day))
        .groupBy("userid", "_day", "_stretch")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("views"),
            F.collect_set("pageid").alias("_pages"),
            entry.alias("entry_page"),
            exit_.alias("exit_page"),
        )
    )
    of_user = Window.partitionBy("userid").orderBy("start_ts")
    joined = stretches.withColumn("_new", _starts_visit(F.col("start_ts"), F.lag("end_ts").over(of_user), gap))
    visits = joined.withColumn("visit_no", F.sum("_new").over(of_user)).groupBy("userid", "visit_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("views").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_pages")))).cast("bigint").alias("pages"),
        F.min(F.struct("start_ts", "entry_page"))["entry_page"].alias("entry_page"),
        F.max(F.struct("end_ts", "exit_page"))["exit_page"].alias("exit_page"),
    )
    return visits


def page_pv_trend(hits: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Views of every page on every day from its first view to ``last_day``, with seven-day totals and their change."""
    views = hits.where(is_view() & F.col("pageid").isNotNull())
    daily = views.groupBy("pageid", "date").agg(F.count(F.lit(1)).alias("pv"))
    of_page = Window.partitionBy("pageid").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(of_page), 1), F.lit(last_day).cast("date"))
    every_day = daily.select("pageid", "pv", F.col("date").alias("_seen"), until.alias("_until")).select(
        "pageid", F.explode(F.sequence("_seen", "_until")).alias("date"), "_seen", "pv"
    )
    filled = every_day.select("pageid", "date", F.when(F.col("date") == F.col("_seen"), F.col("pv")).otherwise(0).alias("pv"))
    week = F.sum("pv").over(of_page.rowsBetween(-6, 0))
    before = F.coalesce(F.sum("pv").over(of_page.rowsBetween(-13, -7)), F.lit(0))
    return filled.select("pageid", "date", "pv", week.alias("week_pv"), (week - before).alias("week_change"))


def returning_visitors(hits: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Of the visitors first seen on a day (a cohort), how many came back each number of days later, up to ``last_day``."""
    views = hits.where(is_view() & F.col("userid").isNotNull())
    days = views.select("userid", "date").distinct()
    seen = days.withColumn("cohort", F.min("date").over(Window.partitionBy("userid")))
    counted = seen.groupBy("cohort", F.date_diff("date", "cohort").alias("_day")).agg(F.count(F.lit(1)).alias("_returned"))
    of_cohort = Window.partitionBy("cohort").orderBy("_day")
    until = F.coalesce(F.lead("_day").over(of_cohort) - 1, F.date_diff(F.lit(last_day).cast("date"), "cohort"))
    every_day = counted.select(
        "cohort", "_day", "_returned", F.first("_returned").over(of_cohort).alias("visitors"), until.alias("_until")
    ).select("*", F.explode(F.sequence("_day", "_until")).alias("day_no"))
    returned = F.when(F.col("day_no") == F.col("_day"), F.col("_returned")).otherwise(0)
    return every_day.select("cohort", "day_no", "visitors", returned.alias("returned")).withColumn(
        "rate", rate_half_up("returned", "visitors")
    )


def page_transitions(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Where readers go from every page: moves, visitors and share of each next page, null where the visit ended.

    A user's views are cut into blocks of a quarter of a day, so a crawler's
    are spread over many tasks.  The first views of a block are also laid
    behind the block before, where the next page of its last view is found.
    """
    gap, block = gap_minutes * 60_000, max(DAY_MILLIS // 4, gap_minutes * 60_000)
    views = hits.where(is_view() & F.col("userid").isNotNull() & F.col("pageid").isNotNull()).select("userid", "ts", "pageid").distinct()
    own = F.expr(f"ts div {block} - IF(ts % {block} < 0, 1, 0)")
    early = F.pmod("ts", F.lit(block)) <= gap
    places = F.when(early, F.array(own, own - 1)).otherwise(F.array(own))
    placed = views.select("*", own.alias("_own"), F.explode(places).alias("_block"))
    following = Window.partitionBy("userid", "_block").orderBy("ts", "pageid")
    near = F.try_subtract(F.lead("ts").over(following), F.col("ts")) <= gap
    moves = placed.withColumn("next_page", F.when(near, F.lead("pageid").over(following))).where("_own = _block")
    counted = moves.groupBy("pageid", "next_page").agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("userid").alias("visitors"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("pageid")))


def visitor_bitmaps(hits: DataFrame) -> DataFrame:
    """Visitors of every day, for the whole site and each section, as bitmaps of user ids.

    Rows (date, site, section, bucket, bits, anonymous).  A day without views
    has a row in which ``site`` is null.
    """
    views = hits.where(is_view()).withColumn("bucket", F.bitmap_bucket_number("userid"))
    anonymous = F.max(F.col("userid").isNull().cast("int")).alias("anonymous")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("userid")).alias("bits")
    sections = views.groupBy("date", "section", "bucket").agg(bits, anonymous)
    site = sections.groupBy("date", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"), F.max("anonymous").alias("anonymous"))
    both = sections.where(F.col("section").isNotNull()).withColumn("site", F.lit(False)).unionByName(
        site.withColumn("site", F.lit(True)), allowMissingColumns=True
    )
    return both.unionByName(hits.select("date").distinct(), allowMissingColumns=True)


def visitors_in_days(bitmaps: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Exact visitors over the last days, ending on each stored day, from ``visitor_bitmaps``.

    ``spans`` maps a column name to its number of days.  All anonymous
    visitors count as one.
    """
    days = bitmaps.select(F.col("date").alias("_day")).distinct()
    until = F.explode(F.sequence(F.col("date"), F.date_add("date", max(spans.values()) - 1)))
    reaching = bitmaps.where(F.col("site").isNotNull()).withColumn("_day", until).join(days, "_day", "left_semi")
    age = F.datediff("_day", "date")
    merged = reaching.groupBy("_day", "site", "section", "bucket").agg(
        *[F.bitmap_or_agg(F.when(age < n, F.col("bits"))).alias(name) for name, n in spans.items()],
        *[F.max(F.when(age < n, F.col("anonymous"))).alias(f"_{name}") for name, n in spans.items()],
    )
    visitors = [
        (F.coalesce(F.sum(F.bitmap_count(name)), F.lit(0)) + F.coalesce(F.max(f"_{name}"), F.lit(0))).alias(name) for name in spans
    ]
    return merged.groupBy("_day", "site", "section").agg(*visitors).select(F.col("_day").alias("date"), "section", *spans)
