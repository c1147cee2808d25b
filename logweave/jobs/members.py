"""Member profile jobs over the ``members`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import members as plan
from logweave.sources.files import read_leaf, write_json_lines, write_parquet
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir


def members_in_countries(spark: SparkSession, tables_dir: str, countries: Sequence[str] | None = None) -> DataFrame:
    """Members whose country code is in the given list."""
    return plan.members_in_countries(read_table(spark, tables_dir, "members"), countries)


def members_json_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write name and colour as JSON lines, append the same rows again, read the dataset back."""
    out = out_dir or fresh_dir(spark, "members-json")
    rows = read_table(spark, tables_dir, "members").select("name", "favorite_color")
    write_json_lines(rows, out, mode="errorifexists")
    write_json_lines(rows, out, mode="append")
    return spark.read.schema("name string, favorite_color string").json(out)


def members_partitioned_layout(
    spark: SparkSession,
    tables_dir: str,
    leaf_gender: str = "male",
    leaf_country: str = "US",
    out_dir: str | None = None,
) -> DataFrame:
    """Write members partitioned by gender then country; read one leaf back with its keys."""
    out = out_dir or fresh_dir(spark, "members-layout")
    members = read_table(spark, tables_dir, "members")
    write_parquet(members, out, partition_by=["gender", "country"])
    leaf = read_leaf(spark, out, {"gender": leaf_gender, "country": leaf_country}, schema=members.schema)
    return leaf.select("name", "favorite_color", "favorite_numbers", "gender", "country")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

MEMBERS_IN_COUNTRIES_SQL = "SELECT * FROM members WHERE country IN ('CN', 'US')"

MEMBERS_JSON_APPEND_SQL = """
SELECT name, favorite_color FROM members UNION ALL SELECT name, favorite_color FROM members
"""

MEMBERS_PARTITIONED_LAYOUT_SQL = """
SELECT name, favorite_color, favorite_numbers, gender, country FROM members
WHERE gender = 'male' AND country = 'US'
"""
