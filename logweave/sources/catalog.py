"""Catalog tables: replace a whole table, or replace only some of its partitions."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.workspace import replace_table


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the session catalog knows table ``name``."""
    return spark.catalog.tableExists(name)


def replace_partition(df: DataFrame, name: str, location: str, column: str, value) -> None:
    """Make partition ``column = value`` of table ``name`` hold exactly the rows of ``df``.

    The table is created (at ``location``, partitioned by ``column``) on first
    use.  Afterwards ``INSERT OVERWRITE ... PARTITION`` replaces that one
    partition and leaves every other one untouched, whatever the session's
    overwrite mode, so rerunning a day is idempotent.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        spark.sql(f"CREATE TABLE {name} ({_ddl(df)}) USING parquet PARTITIONED BY ({column}) LOCATION '{location}'")
    view = f"_rows_{uuid.uuid4().hex}"
    data_cols = [c for c in spark.table(name).columns if c != column]
    df.select(*data_cols).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = {_literal(value)}) "
        f"SELECT {', '.join(data_cols)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def load_table(spark: SparkSession, name: str, df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Drop and recreate ``name`` from ``df``, then return the table."""
    replace_table(df, name, location, list(partition_by) or None)
    return spark.table(name)
