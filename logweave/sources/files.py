"""File sinks and layout-aware readers.

Writers default to failing when the target exists, so a job never silently
replaces data it did not mean to touch; appends and partition overwrites are
explicit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write Parquet (optionally partitioned); fails if ``path`` exists unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def convert_format(
    spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str, columns: Sequence[str], schema=None
) -> str:
    """Load one format, keep ``columns`` and save in another; fails if ``dst`` exists."""
    reader = spark.read.format(src_format)
    if schema is not None:
        reader = reader.schema(schema)
    reader.load(src).select(*columns).write.format(dst_format).mode("errorifexists").save(dst)
    return dst


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """JSON lines; null fields are left out of each object."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
    return path


def write_text_lines(df: DataFrame, line: str, path: str) -> str:
    """A folder of plain text part files, one row per line; fails if ``path`` exists."""
    df.select(F.col(line).cast("string")).write.mode("errorifexists").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of the text files at ``path``, cut only at ``line_sep``.

    Carriage returns stay part of a line (Spark's default would also cut at them).
    """
    return spark.read.option("lineSep", line_sep).text(path).withColumnRenamed("value", "line")


def read_leaf(
    spark: SparkSession, root: str, values: Mapping[str, str], fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read one leaf folder of a partitioned layout with its partition columns recovered.

    With ``schema`` (data and partition columns), a leaf that was never
    written reads as an empty frame instead of failing.
    """
    leaf = "/".join(f"{k}={v}" for k, v in values.items())
    reader = spark.read.format(fmt).option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(f"{root.rstrip('/')}/{leaf}")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def land_with_quarantine(
    classified: DataFrame, path: str, flag: str, keep: Sequence[str], raw: Sequence[str]
) -> StructType:
    """Write typed rows and rejected rows in one pass, split by a ``status`` folder.

    ``status=valid`` holds the ``keep`` columns of rows whose ``flag`` is
    true; ``status=quarantine`` holds the ``raw`` columns of the rest.
    Returns the schema written, for reading the landing back.
    """
    status = F.when(F.col(flag), F.lit("valid")).otherwise(F.lit("quarantine"))
    cols = list(dict.fromkeys([*keep, *raw]))
    rows = classified.select(*cols, status.alias("status"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(path)
    return rows.schema


def read_landed(spark: SparkSession, path: str, status: str, columns: Sequence[str], schema: StructType) -> DataFrame:
    """One side of a ``land_with_quarantine`` output (pruned to its status folder)."""
    return spark.read.schema(schema).parquet(path).where(F.col("status") == status).select(*columns)


def read_delimited(
    spark: SparkSession, path: str, schema, sep: str, null_value: str = "null", strict: bool = True
) -> DataFrame:
    """A separated text log as a typed table.

    No quoting is applied (a quote is data).  ``strict`` fails on a line
    that does not fit the schema; otherwise such fields become null.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("nullValue", null_value)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def parse_delimited(df: DataFrame, line: str, schema: str, sep: str, null_value: str = "null") -> DataFrame:
    """Parse a column of separated lines with ``from_csv`` (lenient: bad fields become null)."""
    parsed = F.from_csv(F.col(line), schema, {"sep": sep, "quote": "", "nullValue": null_value})
    return df.select(parsed.alias("_r")).select("_r.*")


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; missing members read as null.  Pass a schema to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
