"""Projections, derived columns and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import fields, tokens


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep the named columns or expressions."""
    return df.select(*cols)


def derive(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(dict(exprs))


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows satisfying ``condition``."""
    return df.where(condition)


def filter_nulls(df: DataFrame, column: str, keep_null: bool) -> DataFrame:
    """Rows whose ``column`` is null (``keep_null``) or not null."""
    c = F.col(column)
    return df.where(c.isNull() if keep_null else c.isNotNull())


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value equals one listed value exactly; an empty list keeps nothing."""
    return df.where(F.col(column).isin(list(values)))


def allow_list_condition(params: Mapping[str, Sequence[str]]) -> Column:
    """AND of one ``isin`` per non-empty allow-list; empty lists constrain nothing.

    Meant for ``where``: a null value makes its ``isin`` null, which a filter
    treats as false, so null never matches a non-empty list.  The plain
    ``isin`` terms are pushed down to the Parquet scan.
    """
    cond = F.lit(True)
    for column, allowed in params.items():
        allowed = list(allowed or [])
        if allowed:
            cond = cond & F.col(column).isin(allowed)
    return cond


def filter_by_params(df: DataFrame, params: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep rows passing every non-empty per-column allow-list."""
    return df.where(allow_list_condition({k: v for k, v in params.items() if k in df.columns}))


def explode_tokens(df: DataFrame, column: str, alias: str = "word", keep_empty: bool = False) -> DataFrame:
    """One row per word of ``column``: empty tokens dropped, or kept as a field split keeps them."""
    words = fields(column) if keep_empty else tokens(column)
    return df.select(F.explode(words).alias(alias))


def sql_query(df: DataFrame, view: str, query: str, **args) -> DataFrame:
    """Name a frame and query it with SQL; named parameters are bound, not spliced."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query, args=args or None)


def key_by(df: DataFrame, keys: Sequence[str | Column], values: Sequence[str | Column] = ()) -> DataFrame:
    """Key columns first, then value columns (a simple or composite key, or key and value swapped)."""
    return df.select(*keys, *values)
