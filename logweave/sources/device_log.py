"""The app's device traffic log: ``ts<TAB>device_id<TAB>up<TAB>down`` lines.

A line is split on tabs with empty pieces dropped.  It is valid when exactly
four pieces remain and pieces 1, 3 and 4 are plain ASCII digit strings that
fit a signed 64-bit integer.  Everything else (blank lines, headers, ``-``
counts, stray carriage returns or spaces, missing fields) is quarantined with
its raw text, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logweave.functions.text import tokens

#: Typed schema of a parsed device log line.
ACCESS_LOG_SCHEMA = StructType(
    [
        StructField("ts", LongType()),
        StructField("device_id", StringType()),
        StructField("up_traffic", LongType()),
        StructField("down_traffic", LongType()),
    ]
)

_DIGITS = r"\A[0-9]+\z"


def _count(piece: Column) -> Column:
    return F.when(piece.rlike(_DIGITS), piece.try_cast("bigint"))


def classify_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed columns and a ``valid`` flag to every raw line (one row per input row).

    The split is computed once and the checks read its pieces, in stacked
    projections that Spark keeps separate because the split is not cheap.
    """
    split = raw.select(F.col(line_col).alias("line"), tokens(F.col(line_col), "\t").alias("_p"))
    pieces = split.select(
        "line", F.size("_p").alias("_n"), *[F.get("_p", i).alias(f"_p{i}") for i in range(4)]
    )
    typed = pieces.select(
        "line", "_n", _count(F.col("_p0")).alias("_ts"), F.col("_p1").alias("_dev"),
        _count(F.col("_p2")).alias("_up"), _count(F.col("_p3")).alias("_down"),
    )
    valid = (F.col("_n") == 4) & F.col("_ts").isNotNull() & F.col("_up").isNotNull() & F.col("_down").isNotNull()
    flagged = typed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return flagged.select(
        "line",
        F.when(F.col("valid"), F.col("_ts")).alias("ts"),
        F.when(F.col("valid"), F.col("_dev")).alias("device_id"),
        F.when(F.col("valid"), F.col("_up")).alias("up_traffic"),
        F.when(F.col("valid"), F.col("_down")).alias("down_traffic"),
        "valid",
    )


def parse_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines as typed rows (repeats kept); invalid lines are left out."""
    return classify_lines(raw, line_col).where("valid").select(*ACCESS_LOG_SCHEMA.fieldNames())


def quarantined_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines with their raw text."""
    return classify_lines(raw, line_col).where(~F.col("valid")).select("line")


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of only spaces and tabs."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"\A[ \t]*\z")
