"""Device traffic jobs over the raw ``device_log`` lines.

``device_log_parse`` lands typed rows and quarantined lines in one pass; the
reports read the landed typed rows, so bad lines are set aside exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.aggregates import observe_totals
from logweave.plans import devices as plan
from logweave.sources import device_log
from logweave.sources.files import land_with_quarantine, read_landed
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir

TYPED_COLUMNS = device_log.ACCESS_LOG_SCHEMA.fieldNames()


def land_device_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Parse the log, write typed rows and quarantined raw lines in one pass.

    Returns the landing folder, the schema written and the side totals
    observed during that same pass.
    """
    out = out_dir or fresh_dir(spark, "device-log")
    classified = device_log.classify_lines(read_table(spark, tables_dir, "device_log"))
    observed, obs = _observe(classified)
    schema = land_with_quarantine(observed, out, "valid", TYPED_COLUMNS, ["line"])
    return out, schema, obs.get


def _observe(classified: DataFrame):
    invalid = ~F.col("valid")
    return observe_totals(
        classified,
        "device_log_totals",
        total_lines=F.count(F.lit(1)),
        valid_lines=F.count_if(F.col("valid")),
        invalid_lines=F.count_if(invalid),
        blank_lines=F.count_if(invalid & device_log.is_blank("line")),
    )


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, schema, _ = land_device_log(spark, tables_dir)
    return read_landed(spark, out, "valid", TYPED_COLUMNS, schema)


def device_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the valid device log lines (bad lines go to quarantine)."""
    return _typed(spark, tables_dir)


def parse_side_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, bad and blank line counts, observed while the typed rows are written."""
    _, _, totals = land_device_log(spark, tables_dir)
    names = ["total_lines", "valid_lines", "invalid_lines", "blank_lines"]
    row = [tuple(int(totals[n]) for n in names)]
    return spark.createDataFrame(row, ", ".join(f"{n} bigint" for n in names))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_log.parse_lines(read_table(spark, tables_dir, "device_log"))


def device_traffic_top(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest devices over the landed typed rows; invalid lines sit in the quarantine.

    The log is parsed once: the landing pass writes typed rows and bad lines
    together, and the ranking reads the narrow typed columns back (measured
    faster than parsing the raw lines a second time).
    """
    return plan.device_traffic_top(_typed(spark, tables_dir), n)


def device_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, upload, download and first and last time per device."""
    return plan.device_totals(_parsed(spark, tables_dir))


def device_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic per device with its rank in the day by upload."""
    return plan.device_daily_traffic(_parsed(spark, tables_dir))


def traffic_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total upload and download of all valid lines."""
    return plan.traffic_total(_parsed(spark, tables_dir))


def traffic_by_parameter(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Every line's traffic scaled by one shared factor (64-bit, overflow is an error)."""
    return plan.traffic_by_parameter(_parsed(spark, tables_dir), factor)


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line with its position by upload, then download, time and device."""
    return plan.secondary_sort(_parsed(spark, tables_dir))


def top_k_upload(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k largest single upload values, duplicates kept."""
    return plan.top_k_upload(_parsed(spark, tables_dir), k)


def first_n_lines(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The earliest n lines in a repeatable order."""
    return plan.first_n_lines(_parsed(spark, tables_dir), n)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

VALID_DEVICE_LINES_SQL = """
WITH pieces AS (SELECT line, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS p FROM device_log),
     checked AS (SELECT line, p, len(p) = 4
                   AND coalesce(regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
                   AND coalesce(regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL, false)
                   AND coalesce(regexp_full_match(p[4], '[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL, false)
                   AS valid FROM pieces),
     v AS (SELECT TRY_CAST(p[1] AS BIGINT) AS ts, p[2] AS device_id, TRY_CAST(p[3] AS BIGINT) AS up_traffic,
                  TRY_CAST(p[4] AS BIGINT) AS down_traffic FROM checked WHERE valid)
"""

DEVICE_LOG_PARSE_SQL = VALID_DEVICE_LINES_SQL + "SELECT ts, device_id, up_traffic, down_traffic FROM v"

PARSE_SIDE_TOTALS_SQL = VALID_DEVICE_LINES_SQL + """
SELECT count(*) AS total_lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid) AS invalid_lines,
       count(*) FILTER (WHERE NOT valid AND regexp_full_match(line, '[ \t]*')) AS blank_lines
FROM checked
"""

DEVICE_TRAFFIC_TOP_SQL = VALID_DEVICE_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY up DESC, down DESC, first_ts DESC, device_id) AS INTEGER) AS position,
       device_id, up, down, first_ts
FROM (SELECT device_id, CAST(sum(up_traffic) AS BIGINT) AS up, CAST(sum(down_traffic) AS BIGINT) AS down,
             min(ts) AS first_ts FROM v GROUP BY device_id) t
ORDER BY position LIMIT 10
"""

DEVICE_TRAFFIC_TOTALS_SQL = VALID_DEVICE_LINES_SQL + """
SELECT device_id, count(*) AS lines, CAST(sum(up_traffic) AS BIGINT) AS up, CAST(sum(down_traffic) AS BIGINT) AS down,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY device_id
"""

DEVICE_DAILY_TRAFFIC_SQL = VALID_DEVICE_LINES_SQL + """
SELECT day, device_id, lines, up, down,
       CAST(row_number() OVER (PARTITION BY day ORDER BY up DESC, down DESC, device_id) AS INTEGER) AS position
FROM (SELECT CAST(epoch_ms(ts) AS DATE) AS day, device_id, count(*) AS lines,
             CAST(sum(up_traffic) AS BIGINT) AS up, CAST(sum(down_traffic) AS BIGINT) AS down
      FROM v GROUP BY 1, 2) d
"""

TRAFFIC_TOTAL_SQL = VALID_DEVICE_LINES_SQL + """
SELECT CAST(sum(up_traffic) AS BIGINT) AS up, CAST(sum(down_traffic) AS BIGINT) AS down, count(*) AS lines FROM v
"""

TRAFFIC_BY_PARAMETER_SQL = VALID_DEVICE_LINES_SQL + """
SELECT ts, device_id, up_traffic * 3 AS up, down_traffic * 3 AS down FROM v
"""

SECONDARY_SORT_SQL = VALID_DEVICE_LINES_SQL + """
SELECT row_number() OVER (ORDER BY up_traffic, down_traffic, ts, device_id) AS position,
       ts, device_id, up_traffic, down_traffic FROM v
"""

TOP_K_UPLOAD_SQL = VALID_DEVICE_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY up_traffic DESC) AS INTEGER) AS position, up_traffic
FROM v ORDER BY up_traffic DESC LIMIT 3
"""

FIRST_N_LINES_SQL = VALID_DEVICE_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY ts, device_id, up_traffic, down_traffic) AS INTEGER) AS position,
       ts, device_id, up_traffic, down_traffic
FROM v ORDER BY ts, device_id, up_traffic, down_traffic LIMIT 3
"""
