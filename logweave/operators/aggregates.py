"""Aggregations.

All of them are ``groupBy(...).agg(...)`` so that Spark computes partial
aggregates before the shuffle; a hot key then ships one partial row per map
task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def total(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """One-row sum; null for no rows."""
    return df.agg(F.sum(column).alias(alias))


def row_count(df: DataFrame, alias: str = "count") -> DataFrame:
    """One-row count of all rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by_key(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key (64-bit counts)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Sum of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))


def aggregate_by_key(df: DataFrame, keys: Sequence[str], *exprs: Column) -> DataFrame:
    """Per-key fold expressed as aggregate expressions (planned as partial + final)."""
    return df.groupBy(*keys).agg(*exprs)


def group_values(df: DataFrame, keys: Sequence[str], value: str, alias: str = "values") -> DataFrame:
    """Every value per key, duplicates included, sorted ascending; nulls left out.

    Values are counted per ``(key, value)`` first so repeated values cross
    the shuffle once, then expanded back into the list.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).count()
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "count")))
    listed = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["count"].cast("int"))))
    return counted.groupBy(*keys).agg(listed.alias(alias))


def multi_aggregate(df: DataFrame, keys: Sequence[str], **exprs: Column) -> DataFrame:
    """Several aggregates in one pass, named by keyword."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in exprs.items()])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows with exact repeats removed (nulls equal to nulls)."""
    return df.distinct()


def count_distinct_by_key(df: DataFrame, keys: Sequence[str], value: str, alias: str = "distinct") -> DataFrame:
    """Exact distinct non-null values per key."""
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(alias))


def visitors(user: Column | str) -> Column:
    """Distinct visitors where every null (anonymous) user counts together as one."""
    u = F.col(user) if isinstance(user, str) else user
    return F.count_distinct(u) + F.max(F.when(u.isNull(), 1).otherwise(0))


def having(df: DataFrame, keys: Sequence[str], agg: Column, condition: Column) -> DataFrame:
    """Groups whose aggregate satisfies ``condition`` (which may refer to the aggregate's alias)."""
    return df.groupBy(*keys).agg(agg).where(condition)


def observe_totals(df: DataFrame, name: str, **exprs: Column) -> tuple[DataFrame, Observation]:
    """Attach side totals that are filled in by whatever action runs ``df``."""
    obs = Observation(name)
    return df.observe(obs, *[e.alias(n) for n, e in exprs.items()]), obs
