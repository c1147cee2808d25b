"""Live advert clicks: filtering against a static blacklist, running charges, and delivery to a billing service."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.custom import for_each_partition
from logweave.plans.ads import blacklist_filter
from logweave.streaming.partials import read_partials, run_partials, totals
from logweave.streaming.runner import run_available_now
from logweave.workspace import is_complete


def filter_clicks_stream(spark: SparkSession, clicks: DataFrame, blacklist: DataFrame, out: str) -> DataFrame:
    """Append billable clicks of a click stream to an exactly-once file sink; returns the sink's rows."""
    passing = blacklist_filter(clicks, blacklist)
    writer = passing.writeStream.format("parquet").option("path", f"{out}/clicks").outputMode("append")
    run_available_now(writer, f"{out}/checkpoint")
    return spark.read.schema(clicks.schema).parquet(f"{out}/clicks")


def charge_clicks_stream(spark: SparkSession, clicks: DataFrame, blacklist: DataFrame, out: str) -> DataFrame:
    """Chargeable clicks per advert since the stream began; a click that is logged again is charged once.

    The state store remembers every click for good, since a repeat may come
    at any time.  Each micro-batch writes the charges it adds.
    """

    def charges(batch: DataFrame) -> DataFrame:
        return batch.groupBy("ad_id").agg(F.count(F.lit(1)).alias("charged"))

    once = blacklist_filter(clicks, blacklist).dropDuplicates()
    run_partials(once, charges, f"{out}/charges", f"{out}/checkpoint", totals("charged"))
    return totals("charged")(read_partials(spark, f"{out}/charges", charges(spark.createDataFrame([], clicks.schema))))


def deliver_clicks_stream(
    clicks: DataFrame, blacklist: DataFrame, send: Callable[[str, Iterator[pa.RecordBatch]], None], out: str
) -> None:
    """Hand every chargeable click to ``send`` as it arrives, once even if it is logged again.

    The workers call ``send`` (see ``for_each_partition``).  A delivery that
    failed is repeated under its name when the job is started again.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/deliveries/batch_id={batch_id}"
        if is_complete(batch.sparkSession, f"{folder}/rows"):
            # A repeated micro-batch delivers the rows kept before, but its state counts only if it is read.
            batch.write.format("noop").mode("overwrite").save()
        for_each_partition(batch, send, folder, f"clicks-{batch_id}")

    once = blacklist_filter(clicks, blacklist).dropDuplicates()
    run_available_now(once.writeStream.foreachBatch(deliver), f"{out}/checkpoint")
