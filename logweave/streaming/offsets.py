"""Which bus messages have landed, as one bit for each offset.

A message may be delivered again at any time.  To find out, an ingest needs
neither the landed messages nor a state that grows with them: the offsets of
every bus partition are kept as bitmaps of 32,768 offsets each, in folders
that are merged as they grow (see ``partials``).  A micro-batch reads only the
bitmaps that its own offsets touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming.partials import read_partials, write_partials

BITMAPS = "topic string, partition int, bucket bigint, bits binary"


def _bucketed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("bucket", F.bitmap_bucket_number("offset"))


def _merged(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("topic", "partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def mark_landed(messages: DataFrame, path: str, batch_id: int) -> None:
    """Record the offsets (topic, partition, offset) that a micro-batch has landed."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")
    write_partials(path, _bucketed(messages).groupBy("topic", "partition", "bucket").agg(bits), batch_id, _merged)


def not_landed(spark: SparkSession, messages: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The messages whose offset no earlier micro-batch has landed."""
    bucketed = _bucketed(messages)
    spans = bucketed.groupBy("topic", "partition").agg(F.min("bucket").alias("low"), F.max("bucket").alias("high")).collect()
    touched = F.lit(False)
    for s in spans:
        touched = touched | ((F.col("topic") == s.topic) & (F.col("partition") == s.partition) & F.col("bucket").between(s.low, s.high))
    known = _merged(read_partials(spark, path, spark.createDataFrame([], BITMAPS), batch_id).where(touched))
    bit = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    landed = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return bucketed.join(known, ["topic", "partition", "bucket"], "left").where(~landed).select(*messages.columns)
