"""Event-time windows: sliding ones put together from panes, and closed ones held in the state store.

A sliding window is a row of panes, so a stream counts each row once, in its
pane, and the panes are added up to windows when they are read.

Windows can also live in the state store and be emitted once each closes.  This is the bounded-state alternative to merged partials: a watermark
``lateness`` behind the latest event time closes windows, append mode emits
each closed window exactly once, and rows arriving later than the watermark
are dropped.  The windows still open when the input stops are emitted by a
later run, once newer events move the watermark past them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming.runner import run_available_now


def pane_size(size: str, slide: str | None) -> str:
    """The longest pane that windows of ``size``, one every ``slide``, are made of."""
    if slide is None:
        return size
    whole, step = (pd.Timedelta(t) // pd.Timedelta("1us") for t in (size, slide))
    return f"{math.gcd(whole, step)} microseconds"


def panes_to_windows(panes: DataFrame, size: str, slide: str | None) -> DataFrame:
    """Give every pane row (``window_start``, ``window_end``, ...) to each window that holds the pane."""
    if slide is None:
        return panes
    others = [c for c in panes.columns if c not in ("window_start", "window_end")]
    held = panes.select(F.window("window_start", size, slide).alias("w"), *others)
    return held.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *others)


def closed_window_counts(
    stream: DataFrame, time: str, keys: list[str], size: str, slide: str | None, lateness: str, name: str = "count"
) -> DataFrame:
    """Rows per (window, keys) as a streaming frame in append mode."""
    w = F.window(time, size, slide) if slide else F.window(time, size)
    counted = stream.withWatermark(time, lateness).groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias(name))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, name)


def run_closed_windows(
    spark: SparkSession, windows: DataFrame, out: str, per_batch: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Append closed windows (optionally transformed per micro-batch) to ``out``; return what is there."""
    if per_batch is None:
        writer = windows.writeStream.format("parquet").option("path", f"{out}/windows").outputMode("append")
    else:
        def write(batch: DataFrame, batch_id: int) -> None:
            per_batch(batch).write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}")

        writer = windows.writeStream.outputMode("append").foreachBatch(write)
    run_available_now(writer, f"{out}/checkpoint")
    shape = windows.schema if per_batch is None else per_batch(spark.createDataFrame([], windows.schema)).schema
    try:
        return spark.read.schema(shape).parquet(f"{out}/windows")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], shape)


def closed_window_visitors(
    stream: DataFrame, time: str, user: str, keys: list[str], size: str, lateness: str, name: str = "uv"
) -> DataFrame:
    """Distinct users per (window, keys), anonymous (null) users counting as one, in append mode.

    Two chained stateful aggregates: one row per (window, keys, user), then
    a count per (window, keys); both close on the same watermark.
    """
    per_user = stream.withWatermark(time, lateness).groupBy(F.window(time, size).alias("w"), *keys, user).agg(
        F.count(F.lit(1)).alias("_views")
    )
    counted = per_user.groupBy("w", *keys).agg(F.count(F.lit(1)).alias(name))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, name)


def closed_window_bounces(stream: DataFrame, time: str, user: str, size: str, lateness: str) -> DataFrame:
    """Users (anonymous as one) with exactly one row per window, in append mode."""
    per_user = stream.withWatermark(time, lateness).groupBy(F.window(time, size).alias("w"), user).agg(
        F.count(F.lit(1)).alias("_views")
    )
    counted = per_user.groupBy("w").agg(F.count_if(F.col("_views") == 1).alias("bounced"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "bounced")
