"""Live news-site metrics from message-bus records.

``land_news_feed`` is the only reader of the bus.  It drops redelivered
records (same topic, partition and offset), validates every message, and
writes valid hits and quarantined raw messages to one folder per micro-batch,
partitioned by ``status``.  A message lands however late it comes.  Live
metrics then stream the landed valid hits, those of one report in one query,
and write per-micro-batch partials (see ``partials``), so every hit counts in
its event-time window however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logweave.functions.values import utc_day
from logweave.sources.news_feed import NEWS_HIT_COLUMNS, classify_messages, once_only
from logweave.streaming.offsets import mark_landed, not_landed
from logweave.streaming.partials import partial_writer, partials_writer, read_partials, run_partials, totals
from logweave.streaming.runner import run_all_available_now, run_available_now, start_continuous
from logweave.streaming.windows import (
    closed_window_bounces,
    closed_window_counts,
    closed_window_visitors,
    pane_size,
    panes_to_windows,
    run_closed_windows,
)
from logweave.workspace import is_complete

_HIT_TYPES = {
    "topic": StringType(), "partition": IntegerType(), "offset": LongType(), "date": DateType(),
    "ts": TimestampType(), "userid": LongType(), "pageid": LongType(), "section": StringType(),
    "action": StringType(),
}

#: Schema of the landing written by ``land_news_feed``.
LANDED_SCHEMA = StructType(
    [StructField(c, _HIT_TYPES[c]) for c in NEWS_HIT_COLUMNS]
    + [StructField("value", BinaryType()), StructField("batch_id", IntegerType()), StructField("status", StringType())]
)

#: What tells one bus message from another; a redelivery has the same.
MESSAGE_KEY = ["topic", "partition", "offset"]

METRIC_NAMES = ("page_pv", "page_uv", "registrations", "bounces", "section_pv")

#: What the metrics read of a hit.
METRIC_COLUMNS = ["ts", "userid", "pageid", "section", "action"]


def landing_rows(records: DataFrame) -> DataFrame:
    """Typed hits for valid messages, raw bytes for quarantined ones, and a ``status`` column."""
    c = classify_messages(records)
    return c.select(
        *NEWS_HIT_COLUMNS,
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )


def ingest_writer(records: DataFrame, out: str) -> DataStreamWriter:
    """The ingest query: every message lands once, in its micro-batch's own folder below ``out``.

    Redeliveries are found by the offsets that have landed (see ``offsets``),
    so no message is too late and no landed file is opened.  A micro-batch
    that is run again after its folder was finished isn't written again.
    """
    spark, offsets = records.sparkSession, f"{out}-offsets"
    nothing = spark.createDataFrame([], LANDED_SCHEMA).drop("batch_id")
    nothing.write.mode("ignore").partitionBy("status").parquet(f"{out}/batch_id=-1")

    def land(batch: DataFrame, batch_id: int) -> None:
        folder, session = f"{out}/batch_id={batch_id}", batch.sparkSession
        if is_complete(session, folder):
            mark_landed(session.read.schema(LANDED_SCHEMA).parquet(folder).select(*MESSAGE_KEY), offsets, batch_id)
            return
        batch.persist()
        new = not_landed(session, once_only(batch), offsets, batch_id)
        landing_rows(new).write.mode("overwrite").partitionBy("status").parquet(folder)
        mark_landed(batch.select(*MESSAGE_KEY), offsets, batch_id)
        batch.unpersist()

    return records.writeStream.foreachBatch(land)


def land_news_feed(records: DataFrame, out: str, checkpoint: str) -> str:
    """Run the ingest to the end of the available records; returns the landing folder."""
    run_available_now(ingest_writer(records, out), checkpoint, None)
    return out


def landed_hits(spark: SparkSession, landing: str, streaming: bool = True) -> DataFrame:
    """Valid hits of a landing, as a stream (default) or as a batch table."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(LANDED_SCHEMA).parquet(landing).where(F.col("status") == "valid").select(*NEWS_HIT_COLUMNS)


def _views() -> Column:
    return F.col("action") == F.lit("view")


def _windowed(df: DataFrame, size: str, *keys: str | Column) -> GroupedData:
    return df.groupBy(F.window("ts", size).alias("w"), *keys)


def _flat(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w")


def _key(*cols: str) -> list[str]:
    return ["window_start", "window_end", *cols]


def _anonymous() -> Column:
    return F.max(F.when(F.col("userid").isNull(), 1).otherwise(0))


# Each metric returns three steps: reduce a micro-batch to partial rows, turn all partial rows into the result,
# and merge partial rows into fewer of the same columns.

def _page_pv(size: str):
    def part(batch: DataFrame) -> DataFrame:
        views = batch.where(_views() & F.col("pageid").isNotNull())
        return _flat(_windowed(views, size, "pageid").agg(F.count(F.lit(1)).alias("pv")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_key("pageid")).agg(F.sum("pv").cast("bigint").alias("pv"))

    return part, merge, totals("pv")


def _page_uv(size: str):
    def part(batch: DataFrame) -> DataFrame:
        views = batch.where(_views() & F.col("pageid").isNotNull())
        return _flat(_windowed(views, size, "pageid", "userid").agg(F.count(F.lit(1)).alias("_n"))).drop("_n")

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_key("pageid")).agg((F.count_distinct("userid") + _anonymous()).alias("uv"))

    return part, merge, totals()


def _registrations(size: str):
    def part(batch: DataFrame) -> DataFrame:
        regs = batch.where(F.col("action") == "register")
        return _flat(_windowed(regs, size).agg(F.count(F.lit(1)).alias("registrations")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_key()).agg(F.sum("registrations").cast("bigint").alias("registrations"))

    return part, merge, totals("registrations")


def _bounces(size: str):
    def part(batch: DataFrame) -> DataFrame:
        return _flat(_windowed(batch.where(_views()), size, "userid").agg(F.count(F.lit(1)).alias("views")))

    def merge(parts: DataFrame) -> DataFrame:
        per_user = parts.groupBy(*_key("userid")).agg(F.sum("views").alias("views"))
        return per_user.groupBy(*_key()).agg(F.count_if(F.col("views") == 1).alias("bounced"))

    return part, merge, totals("views")


def _section_pv(size: str):
    def part(batch: DataFrame) -> DataFrame:
        return _flat(_windowed(batch.where(_views()), size, "section").agg(F.count(F.lit(1)).alias("pv")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_key("section")).agg(F.sum("pv").cast("bigint").alias("pv"))

    return part, merge, totals("pv")


def _hits_count(size: str):
    def part(batch: DataFrame) -> DataFrame:
        return _flat(_windowed(batch, size, "action").agg(F.count(F.lit(1)).alias("hits")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_key()).agg(
            F.sum("hits").cast("bigint").alias("hits"), F.count_distinct("action").alias("distinct_actions")
        )

    return part, merge, totals("hits")


def _approx_page_uv(size: str, lg_config_k: int = 12):
    def part(batch: DataFrame) -> DataFrame:
        views = batch.where(_views() & F.col("pageid").isNotNull())
        return _flat(_windowed(views, size, "pageid").agg(
            F.hll_sketch_agg("userid", lg_config_k).alias("sketch"), _anonymous().alias("anon")
        ))

    def merge(parts: DataFrame) -> DataFrame:
        merged = parts.groupBy(*_key("pageid")).agg(F.hll_union_agg("sketch").alias("_s"), F.max("anon").alias("_a"))
        return merged.select(*_key("pageid"), (F.hll_sketch_estimate("_s") + F.col("_a")).alias("uv_estimate"))

    def fewer(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_key("pageid")).agg(F.hll_union_agg("sketch").alias("sketch"), F.max("anon").alias("anon"))

    return part, merge, fewer


METRICS: dict[str, Callable] = {
    "page_pv": _page_pv,
    "page_uv": _page_uv,
    "registrations": _registrations,
    "bounces": _bounces,
    "section_pv": _section_pv,
    "hits_count": _hits_count,
    "approx_page_uv": _approx_page_uv,
}


def batch_metric(hits: DataFrame, metric: str, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """The same metric over a batch frame of valid hits (one partial, merged)."""
    part, merge, _ = METRICS[metric](pane_size(size, slide))
    return merge(panes_to_windows(part(hits), size, slide))


def start_live_news(
    spark: SparkSession,
    records: DataFrame,
    out: str,
    interval: str = "5 seconds",
    size: str = "5 seconds",
    metrics: tuple[str, ...] = METRIC_NAMES,
) -> list:
    """Start the long-running live news job: the bus ingest plus one query per metric.

    Every query runs on a ``interval`` processing-time trigger with its own
    checkpoint below ``out``; read a metric at any time with
    ``read_metric(spark, out, metric, size)``.  Returns the running queries.
    """
    queries = [start_continuous(ingest_writer(records, f"{out}/landing"), f"{out}/ingest-checkpoint", interval)]
    for m in metrics:
        part, _, fewer = METRICS[m](size)
        writer = partials_writer(landed_hits(spark, f"{out}/landing"), part, f"{out}/{m}/partials", fewer)
        queries.append(start_continuous(writer, f"{out}/{m}/checkpoint", interval))
    return queries


def read_metric(spark: SparkSession, out: str, metric: str, size: str = "5 seconds") -> DataFrame:
    """The current result of a metric started by ``start_live_news``."""
    part, merge, _ = METRICS[metric](size)
    return merge(read_partials(spark, f"{out}/{metric}/partials", _no_partials(spark, part)))


def _no_partials(spark: SparkSession, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return part(spark.createDataFrame([], LANDED_SCHEMA).select(*NEWS_HIT_COLUMNS))


def run_metric(
    spark: SparkSession, landing: str, metric: str, out: str, size: str = "5 seconds", slide: str | None = None
) -> DataFrame:
    """Stream the landed hits into one metric's partials (own checkpoint) and return the merged result."""
    part, merge, fewer = METRICS[metric](pane_size(size, slide))
    partials, checkpoint = f"{out}/partials", f"{out}/checkpoint"
    run_partials(landed_hits(spark, landing), part, partials, checkpoint, fewer)
    panes = read_partials(spark, partials, _no_partials(spark, part))
    return merge(panes_to_windows(fewer(panes) if slide else panes, size, slide))


def run_closed_metric(
    spark: SparkSession, landing: str, metric: str, out: str, size: str = "5 seconds", lateness: str = "1 minute"
) -> DataFrame:
    """Page PV, page UV or bounces with windows kept in the state store and closed on a watermark.

    Each closed window is written once; views later than ``lateness`` behind
    the newest event are dropped.
    """
    views = landed_hits(spark, landing).where(_views())
    if metric == "page_pv":
        windows = closed_window_counts(views.where(F.col("pageid").isNotNull()), "ts", ["pageid"], size, None,
                                       lateness, "pv")
    elif metric == "page_uv":
        windows = closed_window_visitors(views.where(F.col("pageid").isNotNull()), "ts", "userid", ["pageid"], size,
                                         lateness)
    elif metric == "bounces":
        windows = closed_window_bounces(views, "ts", "userid", size, lateness)
    else:
        raise ValueError(f"no closed-window form for {metric}")
    return run_closed_windows(spark, windows, out)


def run_metrics(
    spark: SparkSession, landing: str, metrics: list[str], out: str, size: str = "5 seconds"
) -> dict[str, DataFrame]:
    """Run several metrics over the landed hits in one query, so a micro-batch is read once for all of them.

    Their partials and checkpoint are in a folder of these metrics, apart from
    those of metrics that run alone or in another report.
    """
    together = f"{out}/{'-'.join(metrics)}"
    plans = {m: METRICS[m](size) for m in metrics}
    writes = [partial_writer(f"{together}/{m}/partials", part, fewer) for m, (part, _, fewer) in plans.items()]

    def write_all(batch: DataFrame, batch_id: int) -> None:
        # A backfill is one large micro-batch: on disk it takes no memory from the aggregations.
        batch.persist(StorageLevel.DISK_ONLY)
        for write in writes:
            write(batch, batch_id)
        batch.unpersist()

    hits = landed_hits(spark, landing).select(*METRIC_COLUMNS)
    run_all_available_now([(hits.writeStream.foreachBatch(write_all), f"{together}/checkpoint")])
    return {
        m: merge(read_partials(spark, f"{together}/{m}/partials", _no_partials(spark, part)))
        for m, (part, merge, _) in plans.items()
    }


def long_form(metric: str, df: DataFrame) -> DataFrame:
    """One metric's rows as ``(metric, window_start, window_end, item, value)``."""
    item, value = {
        "page_pv": ("pageid", "pv"),
        "page_uv": ("pageid", "uv"),
        "registrations": (None, "registrations"),
        "bounces": (None, "bounced"),
        "section_pv": ("section", "pv"),
    }[metric]
    item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
    return df.select(
        F.lit(metric).alias("metric"), "window_start", "window_end", item_col.alias("item"),
        F.col(value).cast("bigint").alias("value"),
    )


def live_report(spark: SparkSession, records: DataFrame, out: str, size: str = "5 seconds") -> DataFrame:
    """Land any stream of bus records, run the five metrics over it and return them in long form."""
    landing = land_news_feed(records, f"{out}/landing", f"{out}/ingest-checkpoint")
    results = run_metrics(spark, landing, list(METRIC_NAMES), out, size)
    return reduce(DataFrame.unionByName, [long_form(m, df) for m, df in results.items()])


def running_totals(windows: DataFrame) -> DataFrame:
    """Add to long-form windows their sums ``today`` (within the window's UTC day) and ``total``, by window time."""
    of_item = Window.partitionBy("metric", "item").orderBy("window_start")
    of_day = Window.partitionBy("metric", "item", utc_day("window_start")).orderBy("window_start")
    return windows.select(
        "metric", "item", "window_start", "window_end", "value",
        F.sum("value").over(of_day).alias("today"), F.sum("value").over(of_item).alias("total"),
    )


def news_totals(spark: SparkSession, records: DataFrame, out: str, size: str = "5 seconds") -> DataFrame:
    """Registrations and each page's views per window, added up through the day and since the stream began."""
    landing = land_news_feed(records, f"{out}/landing", f"{out}/ingest-checkpoint")
    results = run_metrics(spark, landing, ["registrations", "page_pv"], out, size)
    return running_totals(reduce(DataFrame.unionByName, [long_form(m, df) for m, df in results.items()]))
