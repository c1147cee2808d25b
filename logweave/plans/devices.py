"""Device traffic reports over parsed device log rows ``(ts, device_id, up_traffic, down_traffic)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import utc_day_of_millis
from logweave.operators.ranking import number_rows, top_k


def device_totals(parsed: DataFrame) -> DataFrame:
    """Lines, total up and down traffic, first and last time per device, in one aggregate."""
    return parsed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("up_traffic").alias("up"),
        F.sum("down_traffic").alias("down"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def device_traffic_top(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest devices by up, then down, then first time (all descending), then id."""
    totals = parsed.groupBy("device_id").agg(
        F.sum("up_traffic").alias("up"), F.sum("down_traffic").alias("down"), F.min("ts").alias("first_ts")
    )
    order = [F.col("up").desc(), F.col("down").desc(), F.col("first_ts").desc(), F.col("device_id").asc()]
    return top_k(totals, order, n).select(
        F.col("position").cast("int"), "device_id", "up", "down", "first_ts"
    )


def device_daily_traffic(parsed: DataFrame) -> DataFrame:
    """Per UTC day and device: lines, up, down and the device's rank in the day by upload."""
    daily = parsed.groupBy(utc_day_of_millis("ts").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up_traffic").alias("up"), F.sum("down_traffic").alias("down")
    )
    order = [F.col("up").desc(), F.col("down").desc(), F.col("device_id").asc()]
    ranked = number_rows(daily, ["day"], order, "position")
    return ranked.select("day", "device_id", "lines", "up", "down", F.col("position").cast("int"))


def traffic_total(parsed: DataFrame) -> DataFrame:
    """Total upload and download and the number of lines (sums are null with no lines)."""
    return parsed.agg(
        F.sum("up_traffic").alias("up"), F.sum("down_traffic").alias("down"), F.count(F.lit(1)).alias("lines")
    )


def traffic_by_parameter(parsed: DataFrame, factor: int = 3) -> DataFrame:
    """Every line's traffic times ``factor``; a product beyond 64 bits raises an error."""

    def scaled(c: str):
        product = F.try_multiply(F.col(c), F.lit(factor).cast("bigint"))
        overflow = F.col(c).isNotNull() & product.isNull()
        return F.when(overflow, F.raise_error(F.lit(f"64-bit overflow scaling {c}"))).otherwise(product)

    return parsed.select("ts", "device_id", scaled("up_traffic").alias("up"), scaled("down_traffic").alias("down"))


def secondary_sort(parsed: DataFrame) -> DataFrame:
    """All lines with their place by upload, download, time and device, ascending."""
    order = [F.col(c).asc() for c in ("up_traffic", "down_traffic", "ts", "device_id")]
    ranked = number_rows(parsed, [], order, "position")
    return ranked.select("position", "ts", "device_id", "up_traffic", "down_traffic")


def top_k_upload(parsed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest single upload values, duplicates kept."""
    out = top_k(parsed.select("up_traffic"), [F.col("up_traffic").desc()], k)
    return out.select(F.col("position").cast("int"), "up_traffic")


def first_n_lines(parsed: DataFrame, n: int = 3) -> DataFrame:
    """The earliest ``n`` lines in a repeatable order."""
    order = [F.col(c).asc() for c in ("ts", "device_id", "up_traffic", "down_traffic")]
    out = top_k(parsed, order, n)
    return out.select(F.col("position").cast("int"), "ts", "device_id", "up_traffic", "down_traffic")
