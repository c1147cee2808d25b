"""Live traffic of the app's devices, from log-agent events."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.device_log import parse_lines
from logweave.streaming.partials import partial_writer, read_partials, totals
from logweave.streaming.runner import previewed, run_available_now


def _per_window(devices: DataFrame) -> DataFrame:
    heaviest = F.min(F.struct((-F.col("up")).alias("up"), "device_id"))
    return devices.groupBy("window_start").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("devices"), F.sum("up").alias("up"),
        F.sum("down").alias("down"), heaviest["device_id"].alias("top_device"), (-heaviest["up"]).alias("top_up"),
    )


def device_traffic_windows(
    spark: SparkSession, lines: DataFrame, out: str, size: str = "5 minutes", preview: int = 0
) -> DataFrame:
    """Lines, active devices, traffic and the heaviest device of every window of the lines' own time.

    ``lines`` is a stream with a column ``line``; invalid lines don't count,
    late ones do.  Windows start at multiples of ``size``, in epoch
    milliseconds.  ``preview`` prints that many windows of each micro-batch.
    """
    millis = pd.Timedelta(size) // pd.Timedelta("1ms")

    def per_device(batch: DataFrame) -> DataFrame:
        start = (F.col("ts") - F.col("ts") % millis).alias("window_start")
        return parse_lines(batch).groupBy(start, "device_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("up_traffic").alias("up"), F.sum("down_traffic").alias("down")
        )

    add_up = totals("lines", "up", "down")
    write = partial_writer(f"{out}/partials", per_device, add_up)
    if preview:
        write = previewed(write, lambda batch: _per_window(per_device(batch)).orderBy("window_start"), preview)
    run_available_now(lines.writeStream.foreachBatch(write), f"{out}/checkpoint")
    empty = per_device(spark.createDataFrame([], lines.schema))
    return _per_window(add_up(read_partials(spark, f"{out}/partials", empty)))
