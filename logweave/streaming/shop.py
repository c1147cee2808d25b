"""Live rankings over sliding windows: hot search words and hot products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ranking import top_n_per_group
from logweave.streaming.partials import read_partials, run_partials, totals
from logweave.streaming.windows import closed_window_counts, pane_size, panes_to_windows, run_closed_windows


def _sliding_counts(
    spark: SparkSession, stream: DataFrame, keys: list[str], size: str, slide: str, out: str
) -> DataFrame:
    """Rows per (sliding window, keys), merged over all micro-batches.  Each row is counted once, in its pane."""
    pane = pane_size(size, slide)

    def reduce_batch(batch: DataFrame) -> DataFrame:
        counted = batch.groupBy(F.window("ts", pane).alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
        return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")

    add_up = totals("count")
    run_partials(stream, reduce_batch, f"{out}/partials", f"{out}/checkpoint", add_up)
    panes = add_up(read_partials(spark, f"{out}/partials", reduce_batch(spark.createDataFrame([], stream.schema))))
    return add_up(panes_to_windows(panes, size, slide))


def hot_search_words(
    spark: SparkSession,
    searches: DataFrame,
    out: str,
    size: str = "60 seconds",
    slide: str = "10 seconds",
    n: int = 3,
    lateness: str | None = None,
) -> DataFrame:
    """Per sliding window, the ``n`` most searched keywords (ties by keyword).

    ``lateness`` switches to closed windows in the state store, as in ``hot_products``.
    """
    words = searches.where(F.col("keyword").isNotNull()).select("ts", F.col("keyword").alias("word"))

    def rank(counts: DataFrame) -> DataFrame:
        top = top_n_per_group(counts, ["window_start"], [F.col("count").desc(), F.col("word").asc()], n)
        return top.select("window_start", "window_end", F.col("position").cast("int"), "word", "count")

    if lateness is not None:
        return run_closed_windows(spark, closed_window_counts(words, "ts", ["word"], size, slide, lateness), out, rank)
    return rank(_sliding_counts(spark, words, ["word"], size, slide, out))


def search_word_counts(
    spark: SparkSession, searches: DataFrame, out: str, size: str = "60 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Searches of every keyword in each sliding window, none dropped as late."""
    words = searches.where(F.col("keyword").isNotNull()).select("ts", F.col("keyword").alias("word"))
    return _sliding_counts(spark, words, ["word"], size, slide, out)


def hot_products(
    spark: SparkSession,
    hits: DataFrame,
    out: str,
    size: str = "60 seconds",
    slide: str = "10 seconds",
    n: int = 3,
    lateness: str | None = None,
) -> DataFrame:
    """Per sliding window and category, the ``n`` most clicked products (ties by product).

    By default every click counts however late (merged partials).  With
    ``lateness`` the windows live in the state store, each closed window
    arrives whole in one micro-batch and is ranked there; later clicks are dropped.
    """
    clicks = hits.where(F.col("category").isNotNull()).select("ts", "category", "product")
    order = [F.col("count").desc(), F.col("product").asc()]

    def rank(counts: DataFrame) -> DataFrame:
        top = top_n_per_group(counts, ["window_start", "category"], order, n)
        return top.select(
            "window_start", "window_end", "category", F.col("position").cast("int"), "product",
            F.col("count").alias("clicks"),
        )

    if lateness is not None:
        windows = closed_window_counts(clicks, "ts", ["category", "product"], size, slide, lateness)
        return run_closed_windows(spark, windows, out, rank)
    return rank(_sliding_counts(spark, clicks, ["category", "product"], size, slide, out))
