"""Caller-supplied functions, run through Arrow-batched pandas.

These are the extension points for logic that built-in expressions cannot
state.  Every form is vectorised (whole Arrow batches reach the function),
and the per-group form pre-reduces each partition first so that a hot key
reaches its final task as one partial per partition, not as all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from logweave.workspace import is_complete


#: Whole numbers keep their type beside nulls; plain pandas would turn them into floats.
_WHOLE = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


def _frame(batch: pa.RecordBatch) -> pd.DataFrame:
    """An Arrow batch in pandas; lists and structs arrive as Python objects, whose numbers are exact too."""
    frame = batch.to_pandas(types_mapper=_WHOLE.get)
    for i, field in enumerate(batch.schema):
        if pa.types.is_nested(field.type):
            frame[field.name] = pd.Series(batch.column(i).to_pylist(), dtype=object)
    return frame


def _with_pandas(fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: StructType):
    """``fn`` over pandas frames as a function over Arrow batches, exact for whole numbers with nulls."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in fn(map(_frame, batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    return run


def map_values(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, return_type: str,
               alias: str | None = None) -> DataFrame:
    """Apply a vectorised per-row function to ``column``."""
    result = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values):
        return pa.Array.from_pandas(fn(values.to_pandas(types_mapper=_WHOLE.get)), type=result)

    apply.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return df.withColumn(alias or column, F.arrow_udf(apply, return_type)(F.col(column)))


def flat_map_rows(df: DataFrame, fn: Callable[[object], Iterable], column: str, alias: str, value_type: str) -> DataFrame:
    """Apply a one-to-many function to ``column``; each result element becomes a row, null ones too."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf.assign(**{alias: pd.Series([list(fn(v)) for v in pdf[column]], index=pdf.index, dtype=object)})
            yield out[out[alias].map(len) > 0].explode(alias)

    return map_partitions(df, expand, _ddl(df.schema.fields) + f", `{alias}` {value_type}")


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: StructType | str) -> DataFrame:
    """Apply an iterator-of-batches function to each partition."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(_with_pandas(fn, schema), schema)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], value: str, reducer: Callable[[object, object], object], value_type: str
) -> DataFrame:
    """Fold ``value`` per key with an associative, commutative ``reducer``.

    Each partition is folded first (map side), the partials are hash
    partitioned on the keys, and each partition folds its keys' partials, so
    no task ever holds more than one partial per upstream partition for a key.
    """
    keys = list(keys)

    def fold(series: pd.Series):
        it = iter(series.dropna())
        acc = next(it, None)
        for v in it:
            acc = reducer(acc, v)
        return acc

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf.groupby(keys, dropna=False, sort=False)[value].agg(fold).reset_index() for pdf in batches]
        if parts:
            merged = pd.concat(parts, ignore_index=True)
            yield merged.groupby(keys, dropna=False, sort=False)[value].agg(fold).reset_index()

    schema = _ddl([df.schema[k] for k in keys]) + f", `{value}` {value_type}"
    partials = map_partitions(df.select(*keys, value), fold_partition, schema)
    return map_partitions(partials.repartition(*keys), fold_partition, schema)


def apply_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: StructType | str) -> DataFrame:
    """Apply a per-group pandas function.  The whole group meets in one task, so
    callers should use it only for groups with a known size bound."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def for_each_partition(
    df: DataFrame, send: Callable[[str, Iterator[pa.RecordBatch]], None], folder: str, name: str = "rows"
) -> None:
    """Hand every partition's rows to a caller's sink, straight from the executors.

    ``send(delivery, batches)`` runs once a partition.  ``folder`` keeps the
    rows before any is sent, and marks what was sent when all are.  So a
    delivery that is repeated after a failure, here or in a later run, has
    the same name and the same rows, and a sink that replaces what it has
    under a name holds every row once.  An error of the sink that lasts ends
    the call.
    """
    spark, rows, delivered = df.sparkSession, f"{folder}/rows", f"{folder}/delivered"
    packed = df.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"))
    if not is_complete(spark, rows):
        packed.write.mode("overwrite").parquet(rows)
    if is_complete(spark, delivered):
        return

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            numbers = batch.column("part").to_numpy()
            for part in dict.fromkeys(numbers.tolist()):
                yield part, pa.RecordBatch.from_struct_array(batch.column("row").filter(pa.array(numbers == part)))

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in groupby(parts(batches), key=lambda held: held[0]):
            send(f"{name}-{part}", (rows for _, rows in own))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32())], ["part"])

    held = spark.read.schema(packed.schema).parquet(rows).repartition("part").sortWithinPartitions("part")
    held.mapInArrow(deliver, "part int").write.mode("overwrite").parquet(delivered)


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
