"""Start streaming queries with one checkpoint each.

``run_available_now`` processes everything available and stops; restarted
with the same checkpoint it resumes where it stopped, so a stream can be run
as a scheduled incremental job.  ``start_continuous`` keeps a query running
on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available_now(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process all input available now, commit it to the checkpoint, and stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_all_available_now(writers: list[tuple[DataStreamWriter, str]]) -> None:
    """Start several available-now queries together (each with its own checkpoint) and wait for all."""
    queries = [w.option("checkpointLocation", c).trigger(availableNow=True).start() for w, c in writers]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def start_continuous(writer: DataStreamWriter, checkpoint: str, interval: str, name: str | None = None) -> StreamingQuery:
    """Start a long-running query with a micro-batch every ``interval``."""
    w = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    if name:
        w = w.queryName(name)
    return w.start()


def previewed(
    write: Callable[[DataFrame, int], None], result: Callable[[DataFrame], DataFrame], rows: int = 10
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that also prints the first rows of each micro-batch's ``result``."""

    def write_and_show(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        print(f"Batch {batch_id}")
        result(batch).show(rows, truncate=False)

    return write_and_show
