"""Column expressions used by the operators and reports.

Everything here builds a ``Column`` that Spark evaluates inside whole-stage
code generation; there is no per-row Python.
"""

from logweave.functions.text import field_at, fields, lines, text_length, tokens
from logweave.functions.values import (
    decode_utf8,
    label,
    null_word,
    rate_half_up,
    report_date,
    to_number,
    utc_day,
    utc_day_of_millis,
)

__all__ = [
    "decode_utf8", "field_at", "fields", "label", "lines", "null_word", "rate_half_up",
    "report_date", "text_length", "to_number", "tokens", "utc_day", "utc_day_of_millis",
]
