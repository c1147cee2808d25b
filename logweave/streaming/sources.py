"""Stream sources: a table's files, landed text files, or a message bus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweave.functions.values import decode_utf8
from logweave.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except (AttributeError, PySparkException):
        # No local JVM (a remote session): a directory lists files below it, a file lists itself.
        listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
        return any(not r.path.rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]) for r in listed)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name``; new files arriving later become new micro-batches.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of part files is streamed as is.
    """
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def stream_text_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, line_sep: str = "\n"
) -> DataFrame:
    """One row (column ``line``) per line of each new text file landing in ``folder``, cut at ``line_sep``."""
    reader = spark.readStream.format("text").option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("value", "line")


def stream_bus(spark: SparkSession, servers: str, topics: Sequence[str], starting_offsets: str = "earliest") -> DataFrame:
    """Records of a Kafka topic set, with the bus record columns (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket with their arrival time (a development source; not fault tolerant)."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .withColumnRenamed("value", "line")
    )


def stream_event_bodies(spark: SparkSession, folder: str, body: str = "body") -> DataFrame:
    """Log-agent events landed as Parquet files with a binary body, decoded to text lines."""
    events = spark.readStream.schema(f"`{body}` binary").parquet(folder)
    return events.select(decode_utf8(body).alias("line"))
