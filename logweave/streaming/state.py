"""Custom keyed state for streams: a caller's running fold per key.

The accumulator of each key lives in the checkpointed state store and never
expires.  The caller's ``fold(accumulator, values)`` receives the key's new
values of a micro-batch as one pandas Series (never row by row), so the
Python work per batch is one call per key that changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.streaming.partials import read_partials, write_partials
from logweave.streaming.runner import run_available_now

Fold = Callable[[object, pd.Series], object]


def running_fold(
    spark: SparkSession, stream: DataFrame, key: str, value: str, fold: Fold, acc_type: str, out: str
) -> DataFrame:
    """Fold every value of each key since the stream started; returns ``(key, value)`` totals.

    Each micro-batch emits the keys it changed with their new accumulator
    (update mode) to ``<out>/updates``; the latest per key is the result.
    """
    key_type = stream.schema[key].dataType.simpleString()

    def update(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        acc = state.get[0] if state.exists else None
        for pdf in batches:
            acc = fold(acc, pdf[value])
        state.update((acc,))
        yield pd.DataFrame({key: [k[0]], value: [acc]})

    folded = stream.select(key, value).groupBy(key).applyInPandasWithState(
        update, f"`{key}` {key_type}, `{value}` {acc_type}", f"acc {acc_type}", "update", GroupStateTimeout.NoTimeout
    )

    def latest(updates: DataFrame) -> DataFrame:
        return updates.groupBy(key).agg(F.max_by(value, "batch_id").alias(value), F.max("batch_id").alias("batch_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partials(f"{out}/updates", batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id, latest)

    run_available_now(folded.writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")
    empty = spark.createDataFrame([], f"`{key}` {key_type}, `{value}` {acc_type}, batch_id bigint")
    return latest(read_partials(spark, f"{out}/updates", empty)).select(key, value)
