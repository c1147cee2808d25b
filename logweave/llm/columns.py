"""Small column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space is the six ASCII characters; everything else belongs to a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def held_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df`` under numbers for names, so that no name an operator gives can clash with theirs."""
    return [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(df.columns)]


def kept_columns(df: DataFrame, replaced: Sequence[str] = ()) -> list[Column]:
    """The ``held_columns`` of ``df`` under their own names, without those of the ``replaced`` names in any case."""
    taken = {name.lower() for name in replaced}
    return [F.col(f"_{i}").alias(c) for i, c in enumerate(df.columns) if c.lower() not in taken]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def numbers(values: Sequence[int]) -> Column:
    """A constant array of whole numbers, folded into one literal when the query is planned."""
    text = ",".join(map(str, values))
    return F.split(F.lit(text), ",").cast("array<bigint>") if text else F.array().cast("array<bigint>")


def position_in(starts: Sequence[int], value: Column) -> Column:
    """How many of the ascending ``starts`` are at most ``value``, by binary search."""
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    table = numbers(starts)
    return F.aggregate(
        numbers(steps),
        F.lit(0).cast("long"),
        lambda at, step: F.when(F.get(table, (at + step - 1).cast("int")) <= value, at + step).otherwise(at),
    )
