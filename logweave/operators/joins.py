"""Joins.

Join strategy is left to Spark: adaptive execution turns a shuffle join into
a broadcast join at run time when a side turns out small.  ``bounded_broadcast``
adds an explicit broadcast only after proving the side's row count is below a
bound, and otherwise leaves the plan alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint ``df`` for broadcast if it has at most ``max_rows`` rows, else return it as is.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Equi-join; repeated keys multiply.  ``null_safe`` lets null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), "inner")
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    others = [F.col(f"r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, "inner").select(*[F.col(f"l.{c}") for c in left.columns], *others)


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keeps unmatched left rows with nulls on the right."""
    return left.join(right, list(keys), "left")


def anti_join_flagged(left: DataFrame, listing: DataFrame, key: str, flag: str) -> DataFrame:
    """Drop left rows whose key is listed with a true flag; false or null flags do not drop.

    Rows whose key is null are kept.  Repeated listing rows never multiply
    the left side.
    """
    blocked = listing.where(F.col(flag) == F.lit(True)).select(key)
    return left.join(blocked, key, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose key occurs on the right, each kept once per left row."""
    return left.join(right.select(*keys), list(keys), "left_semi").select(*left.columns)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of two inputs.  Callers pass deduplicated, bounded dimension sides."""
    return left.crossJoin(right)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_alias: str,
    right_alias: str,
) -> DataFrame:
    """Per key of either side, the sorted values of each side; a missing side gives ``[]``.

    Values are pre-counted per ``(key, value)`` before the key shuffle, so a
    key repeated millions of times ships one row per distinct value, and the
    lists are expanded from the counts at the end.
    """
    def side(df: DataFrame, value: str, tag: int) -> DataFrame:
        counted = df.where(F.col(key).isNotNull()).groupBy(key, value).count()
        return counted.select(key, F.lit(tag).alias("_side"), F.col(value).alias("_v"), "count")

    value_type_l = left.schema[left_value].dataType.simpleString()
    value_type_r = right.schema[right_value].dataType.simpleString()
    both = side(left, left_value, 0).select(
        key, "_side", F.col("_v").alias("_lv"), F.lit(None).cast(value_type_r).alias("_rv"), "count"
    ).unionByName(
        side(right, right_value, 1).select(
            key, "_side", F.lit(None).cast(value_type_l).alias("_lv"), F.col("_v").alias("_rv"), "count"
        )
    )

    def expand(vcol: str, tag: int):
        pairs = F.sort_array(F.collect_list(F.when(F.col("_side") == tag, F.struct(F.col(vcol).alias("v"), "count"))))
        return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["count"].cast("int"))))

    return both.groupBy(key).agg(
        expand("_lv", 0).alias(left_alias), expand("_rv", 1).alias(right_alias)
    )


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Replace keys by values from a lookup table, dropping misses and null values."""
    clean = lookup.dropna()
    return df.join(bounded_broadcast(clean, max_broadcast_rows), key, "inner")


def salted_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", buckets: int = 16
) -> DataFrame:
    """Equi-join that spreads each hot key of ``big`` over ``buckets`` tasks.

    ``big`` rows get a salt from a hash of the whole row (deterministic, so
    a retried task sees the same salt); ``small`` is repeated once per salt.
    Use it when one key may hold a large share of ``big`` and adaptive skew
    handling is not available.  ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``; the result equals the plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(buckets)).cast("int"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt")
    salted_small = small.select("*", salts)
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
