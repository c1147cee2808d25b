"""News-site hits carried as message-bus records (Kafka record layout).

The message value is a UTF-8 line of six fields separated by single spaces:
``date ts userid pageid section action``.  ``date`` is ``yyyy-MM-dd``, ``ts``
is epoch milliseconds, and ``userid``, ``pageid`` and ``section`` may be the
word ``null`` in any letter case.  Malformed values are routed to quarantine
with their raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logweave.functions.values import decode_utf8

#: Schema of a record as the message bus delivers it.
BUS_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

#: Columns of one landed, valid news hit.
NEWS_HIT_COLUMNS = ["topic", "partition", "offset", "date", "ts", "userid", "pageid", "section", "action"]

#: Timestamps are 64-bit microseconds; later times, and earlier ones before 1970, can't be stored with a window around them.
LAST_MILLIS = 9_223_000_000_000_000

_INT = r"\A-?[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _is_null_word(c: Column) -> Column:
    return F.lower(c) == "null"


def classify_lines(rows: DataFrame, line: Column, separator: str) -> DataFrame:
    """Split and validate log lines; adds typed hit columns, with ``ts`` in epoch milliseconds, and a ``valid`` flag.

    ``line`` is binary.  Decoding and splitting happen once, in their own
    projection; the field checks read the split pieces.
    """
    keep = rows.columns
    decoded = rows.select("*", decode_utf8(line).alias("_text"))
    split = decoded.select("*", F.split("_text", separator, -1).alias("_parts"))
    fields = split.select(
        *keep, "_text", F.size("_parts").alias("_n"), *[F.get("_parts", i).alias(f"_f{i}") for i in range(6)]
    )
    f = [F.col(f"_f{i}") for i in range(6)]
    date = F.when(f[0].rlike(_DATE), F.try_to_date(f[0], "yyyy-MM-dd"))
    millis = F.when(f[1].rlike(_INT), f[1].try_cast("bigint"))

    def id_field(c: Column) -> tuple[Column, Column]:
        number = F.when(c.rlike(_INT), c.try_cast("bigint"))
        return F.when(~_is_null_word(c), number), _is_null_word(c) | number.isNotNull()

    userid, user_ok = id_field(f[2])
    pageid, page_ok = id_field(f[3])
    typed = fields.select(
        *keep,
        date.alias("_date"), millis.alias("_ts"), userid.alias("_user"), user_ok.alias("_user_ok"),
        pageid.alias("_page"), page_ok.alias("_page_ok"),
        F.when(~_is_null_word(f[4]), f[4]).alias("_section"), (f[4] != "").alias("_section_ok"),
        f[5].alias("_action"), (f[5] != "").alias("_action_ok"),
        (F.col("_text").isNotNull() & (F.col("_n") == 6)).alias("_shape_ok"),
    )
    valid = F.coalesce(
        F.col("_shape_ok") & F.col("_date").isNotNull() & F.col("_ts").isNotNull() & F.col("_user_ok")
        & F.col("_page_ok") & F.col("_section_ok") & F.col("_action_ok"),
        F.lit(False),
    )
    flagged = typed.withColumn("valid", valid)
    named = {"date": "_date", "ts": "_ts", "userid": "_user", "pageid": "_page", "section": "_section", "action": "_action"}
    return flagged.select(*keep, *[F.when(F.col("valid"), F.col(c)).alias(name) for name, c in named.items()], "valid")


def classify_messages(records: DataFrame) -> DataFrame:
    """Decode and validate every record; adds typed hit columns and a ``valid`` flag."""
    keep = ["topic", "partition", "offset", "timestamp", "value"]
    checked = classify_lines(records.select(*keep), F.col("value"), " ")
    in_range = checked.withColumn("valid", F.col("valid") & F.col("ts").between(-LAST_MILLIS, LAST_MILLIS))
    hit = {c: F.when(F.col("valid"), F.col(c)) for c in ("date", "ts", "userid", "pageid", "section", "action")}
    return in_range.select(*keep, *[(F.timestamp_millis(v) if c == "ts" else v).alias(c) for c, v in hit.items()], "valid")


def log_messages(hits: DataFrame, topic: str = "news-replay") -> DataFrame:
    """Saved news hits as bus records, one message a row.

    Partition and offset are those of the running job, so write the records
    before they are read.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ("date", "ts", "userid", "pageid", "section", "action")]
    return hits.select(
        F.lit(None).cast("binary").alias("key"),
        F.concat_ws(" ", *fields).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def once_only(records: DataFrame) -> DataFrame:
    """One row per message: redeliveries share topic, partition and offset."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def parse_messages(records: DataFrame) -> DataFrame:
    """Valid, once-only news hits as typed rows (batch form)."""
    return classify_messages(once_only(records)).where("valid").select(*NEWS_HIT_COLUMNS)


# The same checks as DuckDB SQL: valid, once-only hits (``hits``), and with their 5-second window (``w``).
VALID_HITS_SQL = """
WITH msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM news_feed),
     texts AS (SELECT topic, "partition", "offset", try(decode(value)) AS s FROM msgs),
     f AS (SELECT topic, "partition", "offset", string_split(s, ' ') AS p FROM texts WHERE s IS NOT NULL),
     checked AS (
       SELECT topic, "partition", "offset", p[1] AS d, p[2] AS t, p[3] AS u, p[4] AS g, p[5] AS sec, p[6] AS act,
              len(p) = 6
              AND coalesce(regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(p[1], '%Y-%m-%d') IS NOT NULL, false)
              AND coalesce(regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
              AND coalesce(lower(p[3]) = 'null'
                           OR (regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL), false)
              AND coalesce(lower(p[4]) = 'null'
                           OR (regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL), false)
              AND coalesce(p[5] <> '', false) AND coalesce(p[6] <> '', false) AS valid
       FROM f),
     hits AS (
       SELECT topic, "partition", "offset", CAST(d AS DATE) AS date, epoch_ms(CAST(t AS BIGINT)) AS ts,
              CASE WHEN lower(u) <> 'null' THEN CAST(u AS BIGINT) END AS userid,
              CASE WHEN lower(g) <> 'null' THEN CAST(g AS BIGINT) END AS pageid,
              CASE WHEN lower(sec) <> 'null' THEN sec END AS section, act AS action
       FROM checked WHERE valid),
     w AS (SELECT *, time_bucket(INTERVAL '5 seconds', ts) AS window_start FROM hits)
"""
