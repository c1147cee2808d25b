"""Where jobs put what they write: output folders, catalog tables, checkpoints.

Every write goes below one shared root.  The root is the folder the cluster
names in ``spark.checkpoint.dir``; when that is unset (a bare local session)
the session's warehouse folder is used instead, never a machine-local
temporary folder.  Each run takes a fresh, uniquely named sub-folder, so a
job never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder all job outputs go below."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_logweave"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path below the work root."""
    return f"{work_root(spark)}/logweave/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    With a local Spark context whose checkpoint folder is unset, the work
    root is used; a remote (Connect) session checkpoints where its server is
    configured to.
    """
    try:
        sc = df.sparkSession.sparkContext
    except (AttributeError, PySparkException):
        sc = None
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(found)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has finished."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def replace_table(df: DataFrame, name: str, location: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``location`` and make it the content of catalog table ``name``.

    The rows are written before the old table is touched, so a failed run
    leaves that as it was.
    """
    _check_external(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(location)
    point_table(df.sparkSession, name, df.schema, location, partition_by)


def _check_external(spark: SparkSession, name: str) -> bool:
    """Whether the table exists; an error if replacing it would delete its files."""
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"table {name} is a managed table; not dropping it")
    return exists


def point_table(
    spark: SparkSession, name: str, schema: StructType, location: str, partition_by: list[str] | None = None
) -> None:
    """Make the Parquet files at ``location``, if any, the content of catalog table ``name``.

    The new table is complete before it takes the name, so a failed load
    leaves the old one as it was.  Only external tables are replaced (which
    deletes no files); a managed table of the same name is left alone and
    reported as an error.
    """
    exists = _check_external(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(location)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(folder)
    new = f"{name}_new_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {new} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(new)
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
