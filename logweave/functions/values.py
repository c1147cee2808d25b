"""Scalar helpers: numbers from text, rates, days and decoding."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLIS_PER_DAY = 86_400_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals; null on zero.

    Both are counts, not negative.  The only rounding is a whole-number
    division, so 29/200 gives 0.15 and 1449999/10000000 gives 0.14.
    """
    num = _col(numerator).cast("decimal(19,0)") * 2 * 10**places
    den = _col(denominator).cast("decimal(19,0)")
    doubled = F.when(den != 0, den * 2)
    raised = num + den
    steps = (raised - raised % doubled) / doubled
    return steps.cast("double") / 10**places


def null_word(s: Column | str) -> Column:
    """Read the word ``null`` (any letter case) as SQL NULL."""
    c = _col(s)
    return F.when(F.lower(c) != "null", c)


def to_number(s: Column | str, type_name: str = "bigint", strict: bool = False) -> Column:
    """Text to an integer type; strict casts fail on bad input, lenient ones give null."""
    c = _col(s)
    return c.cast(type_name) if strict else c.try_cast(type_name)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond count; null beyond the range of dates."""
    return F.date_from_unix_date(F.floor(_col(ms) / _MILLIS_PER_DAY).try_cast("int"))


def report_date(as_of: str | _dt.date | None = None) -> Column:
    """The report day: the day before ``as_of`` (default: the day before today)."""
    if as_of is None:
        return F.date_sub(F.current_date(), 1)
    return F.date_sub(F.lit(as_of).cast("date"), 1)


def decode_utf8(body: Column | str) -> Column:
    """Bytes to text; null when the bytes are not valid UTF-8."""
    text = _col(body).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def label(template: str, *cols: Column | str) -> Column:
    """A display string built with ``format_string``."""
    return F.format_string(template, *[_col(c) for c in cols])
