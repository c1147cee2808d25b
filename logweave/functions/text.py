"""Splitting text into lines, words and fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lines(text: Column | str) -> Column:
    """The lines of a text: cut at every U+000A, no line after a trailing newline.

    Carriage returns and all other characters stay in the line.  A null text
    has no lines.
    """
    t = _col(text)
    parts = F.split(t, "\n", -1)
    keep = F.size(parts) - F.when(t.endswith("\n"), 1).otherwise(0)
    return F.slice(parts, 1, keep)


def tokens(s: Column | str, sep: str = " ") -> Column:
    """Words split on one separator character with every empty token dropped."""
    return F.array_remove(F.split(_col(s), _regex_literal(sep), -1), "")


def fields(s: Column | str) -> Column:
    """A plain field split on U+0020.

    Leading and inner empty tokens are kept, trailing ones are dropped, and a
    line of only spaces (or an empty line) gives an empty array:
    ``' a  b '`` -> ``['', 'a', '', 'b']``.
    """
    trimmed = F.rtrim(_col(s))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def field_at(s: Column | str, index: int, sep: str = " ") -> Column:
    """Field ``index`` (from 0) of a separated string; null when there are fewer fields."""
    return F.get(F.split(_col(s), _regex_literal(sep), -1), index)


def text_length(s: Column | str) -> Column:
    """Length in Unicode code points; 0 for null."""
    return F.coalesce(F.length(_col(s)), F.lit(0))


def _regex_literal(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
