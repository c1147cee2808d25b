"""Sampling, partition layout and user-function jobs."""

from __future__ import annotations

import operator

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import custom, layout, sampling
from logweave.sources.tables import read_table


def sample_hits_fraction(spark: SparkSession, tables_dir: str, p: float = 0.5, seed: int = 7) -> DataFrame:
    """News hits each kept independently with probability p."""
    return sampling.sample_fraction(read_table(spark, tables_dir, "news_access"), p, seed)


def sample_hits_n(spark: SparkSession, tables_dir: str, n: int = 3, seed: int = 7) -> DataFrame:
    """Exactly n random news hits (or all, if fewer)."""
    return sampling.sample_n(read_table(spark, tables_dir, "news_access"), n, seed)


def tag_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student register rows with the number (from 1) of the partition holding each."""
    return layout.tag_partition(read_table(spark, tables_dir, "student_infos"))


def compact_partitions(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Merge the register's partitions into half as many (at least one) without a shuffle."""
    infos = read_table(spark, tables_dir, "student_infos")
    target = n or max(1, _partitions(infos) // 2)
    return layout.compact(infos, target)


def _partitions(df: DataFrame) -> int:
    try:
        return df.rdd.getNumPartitions()
    except (AttributeError, PySparkException):
        return 1


def rebalance_partitions(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Spread the news log evenly over more partitions (round robin) before heavy work."""
    hits = read_table(spark, tables_dir, "news_access")
    target = n or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return layout.rebalance(hits, target)


def _normalise_action(actions):
    return actions.str.strip().str.lower()


def _ids(hit_ids):
    return [v for v in hit_ids if v is not None]


def _rows_per_partition(batches):
    yield pd.DataFrame({"rows": [sum(len(b) for b in batches)]})


def apply_user_function(spark: SparkSession, tables_dir: str, form: str = "group") -> DataFrame:
    """Caller functions over the news log, in each of the four forms.

    * ``row``: a vectorised per-row function (action text trimmed and lower-cased);
    * ``one_to_many``: each hit to its user and page ids, one row each;
    * ``partition``: an iterator function per partition (rows per partition);
    * ``group``: views per section folded by an associative reducer, with map-side partials.
    """
    hits = read_table(spark, tables_dir, "news_access")
    if form == "row":
        return custom.map_values(hits, _normalise_action, "action", "string", "action_normalised")
    if form == "one_to_many":
        ids = hits.select(F.array("userid", "pageid").alias("ids"))
        return custom.flat_map_rows(ids, _ids, "ids", "id", "bigint").select("id")
    if form == "partition":
        return custom.map_partitions(hits.select("action"), _rows_per_partition, "rows long")
    if form == "group":
        views = hits.where(F.col("action") == "view").select("section", F.lit(1).cast("bigint").alias("views"))
        return custom.reduce_groups(views, ["section"], "views", operator.add, "bigint")
    raise ValueError(f"unknown form {form}")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

APPLY_USER_FUNCTION_SQL = """
SELECT section, count(*) AS views FROM news_access WHERE action = 'view' GROUP BY section
"""
