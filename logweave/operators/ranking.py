"""Numbering, top-N and ordering operators.

* ``top_n_per_group`` uses ``row_number`` with a filter, which Spark plans as
  a partial ``WindowGroupLimit`` before the shuffle: each map task forwards at
  most N rows per group, so a hot group costs no more than a cold one.
* ``top_k`` is ``orderBy().limit()``, planned as ``TakeOrderedAndProject``.
* ``number_rows`` numbers whole groups (or the whole table) without putting a
  group in one task: it range-partitions on the full sort key, so a hot group
  is spread over many tasks, and adds to each task's local positions the
  count of the group's rows held by earlier tasks.  The ranged data is
  checkpointed once so that the counting pass and the numbering pass see the
  very same partitions, even when a task is retried after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import bounded_broadcast
from logweave.workspace import checkpoint


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position: str = "position",
) -> DataFrame:
    """At most ``n`` rows per group, numbered from 1 in ``order_by`` order."""
    w = Window.partitionBy(*group_by).orderBy(*_cols(order_by))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def top_values_per_group(
    df: DataFrame, group_by: Sequence[str], value: str, n: int, alias: str = "best"
) -> DataFrame:
    """One row per group with its ``n`` largest non-null values, descending, duplicates kept.

    A single group limit over all rows, nulls ordered last, keeps at most
    ``n`` rows per group (partially, before the shuffle); the nulls among
    them are dropped, so a group with no value gets an empty list.
    """
    kept = top_n_per_group(df, group_by, [F.col(value).desc_nulls_last()], n, "_pos")
    pairs = F.sort_array(F.collect_list(F.struct("_pos", value)))
    values = F.filter(F.transform(pairs, lambda s: s[value]), lambda v: v.isNotNull())
    return kept.groupBy(*group_by).agg(values.alias(alias))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with positions 1..k."""
    head = df.orderBy(*_cols(order_by)).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*_cols(order_by))))


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row from 1 within its group (null keys form a group) in ``order_by`` order.

    Rows that tie on the whole order take consecutive numbers in any order.
    The ranged data is materialised once, so adaptive execution may size its
    partitions freely unless ``num_partitions`` fixes the count.
    """
    sort_key = [F.col(g).asc_nulls_first() for g in group_by] + _cols(order_by)
    ranged = df.repartitionByRange(num_partitions, *sort_key) if num_partitions else df.repartitionByRange(*sort_key)
    ranged = checkpoint(ranged.sortWithinPartitions(*sort_key))
    seq = ranged.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_rid", 33)
    )
    firsts = seq.groupBy("_part", *group_by).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    firsts = firsts.select(
        F.col("_part").alias("_fpart"),
        *[F.col(g).alias(f"_g_{i}") for i, g in enumerate(group_by)],
        "_first",
        "_before",
    )
    cond = [F.col("_part") == F.col("_fpart")] + [
        F.col(g).eqNullSafe(F.col(f"_g_{i}")) for i, g in enumerate(group_by)
    ]
    out = seq.join(bounded_broadcast(checkpoint(firsts)), cond, "inner")
    out = out.withColumn(name, F.col("_rid") - F.col("_first") + F.col("_before") + 1)
    return out.select(*df.columns, name)


def rank_of_values(df: DataFrame, value: str, rank: str = "rank") -> DataFrame:
    """For every distinct ``value`` 1 + the number of rows with a larger one, so equal rows share a rank."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = checkpoint(counts.repartitionByRange(F.col(value).desc()).withColumn("_part", F.spark_partition_id()))
    # Sums of whole partitions are a row a task; within one, rows are added up in order.
    order = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_part").agg(F.sum("_n").alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(before, "_part").withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return ranked.select(value, (1 + F.col("_before") + F.col("_within")).alias(rank))


def sort_by_group_total(
    df: DataFrame, group_by: Sequence[str], value: str, total: str = "group_total", rank: str = "group_rank"
) -> DataFrame:
    """Attach each group's total and the group's rank by total (largest first, ties by key)."""
    totals = df.groupBy(*group_by).agg(F.sum(value).alias(total))
    ranked = number_rows(totals, [], [F.col(total).desc(), *[F.col(g).asc() for g in group_by]], rank)
    ranked = ranked.withColumn(rank, F.col(rank).cast("int"))
    return _null_safe_left(df, ranked, group_by)


def _null_safe_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def sort_by_key(df: DataFrame, keys: Sequence[Column | str], ascending: bool = True) -> DataFrame:
    """A total order over the whole frame (range-partitioned by Spark, not gathered in one task)."""
    cols = [c if isinstance(c, Column) else (F.col(c).asc() if ascending else F.col(c).desc()) for c in keys]
    return df.orderBy(*cols)
