"""Partition layout and reuse."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Label each row with the number (from 1) of the partition that holds it."""
    return df.withColumn(name, F.spark_partition_id() + 1)


def compact(df: DataFrame, n: int, before: str = "from_partition", after: str = "to_partition") -> DataFrame:
    """Merge partitions into ``n`` without a shuffle, recording each row's old and new partition."""
    return tag_partition(tag_partition(df, before).coalesce(n), after)


def rebalance(df: DataFrame, n: int, *keys: str, name: str = "partition") -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin, or hashed on ``keys``)."""
    spread = df.repartition(n, *keys) if keys else df.repartition(n)
    return tag_partition(spread, name)


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` cached for the body of a ``with`` block, then release it."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def apply_parameter(df: DataFrame, column: str, factor: int | float | Column, alias: str | None = None) -> DataFrame:
    """Multiply a column by one shared value (a literal, inlined into generated code)."""
    value = factor if isinstance(factor, Column) else F.lit(factor)
    return df.withColumn(alias or column, F.col(column) * value)
