"""Idempotent per-micro-batch partial aggregates, merged when read.

A stream's windows can receive rows at any time, however late.  Instead of
holding every window in the state store forever, each micro-batch reduces
its own rows to partial aggregates and writes them to a folder of its own.
A retried batch overwrites exactly its own folder, so the output is
exactly-once.  Readers merge the partials (sum counts, union sketches,
deduplicate visitor keys) into the final, complete result.

Small folders are merged into larger ones on the way: after every 16th
micro-batch the last 16 folders become one of the next level, after every
256th the last 16 of those, and so on.  Which folders hold the result follows
from the number of finished micro-batches alone, so nothing has to be deleted
or kept in a list, and a read opens at most 15 folders a level.  A micro-batch
counts once the largest folder that ends with it is complete; one that was
stopped while merging is run again and writes the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming.runner import run_available_now
from logweave.workspace import is_complete

Reducer = Callable[[DataFrame], DataFrame]

#: Folders that are merged into one of the next level.
MERGED = 16


def totals(*names: str) -> Reducer:
    """Merge partial rows that agree in all other columns by adding up the named ones; without names, keep each row once."""

    def merge(parts: DataFrame) -> DataFrame:
        keys = [c for c in parts.columns if c not in names]
        sums = [F.sum(c).alias(c) for c in names]
        return (parts.groupBy(*keys).agg(*sums) if sums else parts.distinct()).select(*parts.columns)

    return merge


def _folder(path: str, level: int, number: int) -> str:
    return f"{path}/level={level}/part={number}"


def _top_folder(path: str, batch_id: int) -> str:
    """The largest folder that ends with a micro-batch.  It is written last."""
    level = 0
    while (batch_id + 1) % MERGED ** (level + 1) == 0:
        level += 1
    return _folder(path, level, (batch_id + 1) // MERGED**level - 1)


def finished_batches(spark: SparkSession, path: str) -> int:
    """How many micro-batches are finished, found by looking at a few folders."""

    def finished(count: int) -> bool:
        return is_complete(spark, _top_folder(path, count - 1))

    if not finished(1):
        return 0
    high = 2
    while finished(high):
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if finished(middle) else (low, middle)
    return low


def result_folders(path: str, batches: int) -> list[str]:
    """The folders that hold the first ``batches`` micro-batches, the largest first."""
    level, start, found = 0, 0, []
    while MERGED ** (level + 1) <= batches:
        level += 1
    for level in range(level, -1, -1):
        size = MERGED**level
        while start + size <= batches:
            found.append(_folder(path, level, start // size))
            start += size
    return found


def write_partials(path: str, partials: DataFrame, batch_id: int, merge: Reducer | None = None) -> None:
    """Write a micro-batch's partial rows and whatever merged folders end with it."""
    partials.write.mode("overwrite").parquet(_folder(path, 0, batch_id))
    level = 1
    while (batch_id + 1) % MERGED**level == 0:
        number = (batch_id + 1) // MERGED**level - 1
        parts = [_folder(path, level - 1, MERGED * number + k) for k in range(MERGED)]
        rows = partials.sparkSession.read.schema(partials.schema).parquet(*parts)
        (merge(rows) if merge else rows).write.mode("overwrite").parquet(_folder(path, level, number))
        level += 1


def partial_writer(path: str, reduce_batch: Reducer, merge: Reducer | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``reduce_batch(batch)``.

    ``merge`` turns partial rows into fewer of the same columns; without it
    merged folders hold all rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partials(path, reduce_batch(batch), batch_id, merge)

    return write


def partials_writer(stream: DataFrame, reduce_batch: Reducer, path: str, merge: Reducer | None = None):
    """The ``writeStream`` of a partials query, ready to start with a checkpoint."""
    return stream.writeStream.foreachBatch(partial_writer(path, reduce_batch, merge))


def run_partials(
    stream: DataFrame, reduce_batch: Reducer, path: str, checkpoint: str, merge: Reducer | None = None
) -> None:
    """Run ``stream`` to the end of its available input, writing partials below ``path``."""
    run_available_now(partials_writer(stream, reduce_batch, path, merge), checkpoint)


def read_partials(spark: SparkSession, path: str, empty: DataFrame, before: int | None = None) -> DataFrame:
    """The partial rows of all finished micro-batches, or of those before one.

    ``empty`` is a frame with the partials' columns; its schema is given to
    the reader, so no footer of any batch is read to infer it, and a path
    with no batch yet reads as empty.
    """
    batches = finished_batches(spark, path)
    folders = result_folders(path, batches if before is None else min(before, batches))
    return spark.read.schema(empty.schema).parquet(*folders) if folders else spark.createDataFrame([], empty.schema)
