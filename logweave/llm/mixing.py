"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words.  Blocks go to sources one at
a time, always to the source with the highest quotient target / (2k - 1) for
its k-th block, so after any number of blocks every source is near its share.
Cutting that order into equal runs gives every shard of the mix whole-number
quotas that follow the targets too.

Blocks only decide the shards: every source gives the words of its own target,
spread evenly over its blocks.  A block is too coarse for small sources, so
those that want fewer than a few stand in line as one pool, which gets blocks
like a source.

Each source's documents stand in a seeded order and are taken block by block
from the start, again from the start once all are used, until the quota is
full.  The order is found without sorting a source in one task: documents
fall into buckets by seeded hash, bucket totals give each bucket its place,
and only rows within a bucket are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.columns import WORD, held_columns, kept_columns
from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

BLOCKS, BUCKET_BITS = 16384, 12
#: Sources that want fewer blocks are pooled.
LEAST_BLOCKS = 4


def source_targets(sources: DataFrame, weights: Sequence[int], ceiling: float) -> DataFrame:
    """Add ``target`` to one row per source (_source, source_size).

    The ``weights`` go round the sources in code-point order, null last.  A
    target stops at ``ceiling`` times the source's size and the excess is
    shared by weight among the others.  A source is full if the share per
    weight, once all sources that fill up earlier are full, exceeds its own
    ceiling per weight; the share at which that ends is the largest one.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    weighted = sources.withColumn("_weight", F.get(cycle, turn)).withColumn("_most", ceiling * F.col("source_size"))
    fills_up = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = fills_up.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    share = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0)))
    shared = weighted.withColumn("_share", share).withColumn("_share", F.max("_share").over(everything))
    return shared.withColumn("target", F.least("_most", F.col("_weight") * F.col("_share"))).drop("_weight", "_most", "_share")


def apportion(targets: DataFrame, blocks: int, shards: int) -> DataFrame:
    """Blocks of each source in each shard: adds ``quotas``, an array of running totals over the shards.

    ``targets`` has one row per source (_source, target).  Only blocks near
    the last ones given out can depend on the order of quotients, but all
    are ranked, since their ranks decide the shard.

    With n sources, the last block given has a quotient of at least
    1 / (2 + n / blocks) in shares of a block, which bounds the blocks that a
    source can get.
    """
    everything = Window.partitionBy()
    total, most = F.sum("target").over(everything), 1 + F.count(F.lit(1)).over(everything) / (2 * blocks)
    seats = targets.withColumn("_fair", F.coalesce(blocks * F.col("target") / F.nullif(total, F.lit(0.0)), F.lit(0.0))).withColumn("_most", most)
    seats = seats.select("_source", "_fair", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_fair") * F.col("_most")).cast("int") + 1)).alias("k"))
    quotient = F.col("_fair") / (2 * F.col("k") - 1)
    highest = Window.orderBy(quotient.desc(), F.col("_source").asc_nulls_last())
    given = seats.where("_fair > 0").withColumn("_rank", F.row_number().over(highest) - 1).where(F.col("_rank") < blocks)
    shard = F.floor(F.col("_rank") * shards / blocks)
    running = [F.count_if(shard <= i).alias(f"s{i}") for i in range(shards)]
    return given.groupBy("_source").agg(F.array(*running).alias("quotas"))


def source_plan(targets: DataFrame, blocks: int, shards: int, ceiling: int) -> DataFrame:
    """Add to ``source_targets`` how many words each source gives and where in the mix they stand.

    ``_wanted`` are the words, ``_before`` those of earlier sources in the
    pool, ``_block`` the words of a block and ``quotas`` the running totals of
    blocks that the source, or its pool, has in the shards.
    """
    everything = Window.partitionBy()
    even = F.sum("source_size").over(everything) / blocks
    sized = targets.withColumn("_even", even).withColumn("_pooled", F.col("target") < LEAST_BLOCKS * F.col("_even"))
    # The prefix keeps the pool apart from a source of that name.
    sized = sized.withColumn("_seat", F.when(F.col("_pooled"), F.lit("pool")).otherwise(F.concat(F.lit("="), "_source")))
    seats = sized.groupBy(F.col("_seat").alias("_source")).agg(F.sum("target").alias("target"))
    quotas = apportion(seats, blocks, shards).withColumnRenamed("_source", "_quota_seat")
    planned = sized.join(quotas, F.col("_seat").eqNullSafe(F.col("_quota_seat")), "left")

    words = F.when(F.col("target") > 0, F.greatest(F.round("target"), F.lit(1))).otherwise(0).cast("long")
    planned = planned.withColumn("_wanted", F.least(words, ceiling * F.col("source_size")))
    in_seat = Window.partitionBy("_seat")
    earlier = in_seat.orderBy("_name").rowsBetween(Window.unboundedPreceding, -1)
    planned = planned.withColumn("_before", F.coalesce(F.sum("_wanted").over(earlier), F.lit(0)))
    given = F.coalesce(F.element_at("quotas", -1), F.lit(0))
    return planned.withColumn("_block", F.sum("_wanted").over(in_seat) / F.greatest(given, F.lit(1)))


def mix_sources(
    df: DataFrame,
    weights: Sequence[int],
    source: str = "source",
    row_id: str = "doc_id",
    text: str = "text",
    ceiling: int = 3,
    blocks: int = BLOCKS,
    shards: int = 16,
    seed: int = 17,
) -> DataFrame:
    """Decide how many words of each row the mix takes.

    Adds ``size`` (words of ``text``, 0 if null), ``source_size`` and
    ``target`` (words of the row's source, and wanted from it), ``taken``
    (words taken, repeats counted, at most ``ceiling`` times the size),
    ``copies`` (whole rows that come nearest to that, at least one of each
    source that has a target) and ``shard`` (where the row's first word goes;
    null if it isn't taken).  The mix is as large as the table, to one word a
    source.  A source misses its target by one word at most and has at most
    one row that is taken in part.  The table of sources is sorted in one
    task.

    Null ids are ordered by their text; rows equal in both are alike, so
    either may be the one taken in part.  A null text has no words.  Other
    columns stay as they are, except those named like a result.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    # Rows without an id are told apart by their text.
    order = F.xxhash64(F.lit(seed), F.when(F.col(row_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(row_id)))
    placed = df.select(
        *held_columns(df), size.alias("size"), named.alias("_name"), order.alias("_order"),
        F.shiftright(order, 64 - BUCKET_BITS).alias("_bucket"), F.col(row_id).alias("_id"),
    )

    buckets = checkpoint(placed.groupBy("_name", "_bucket").agg(F.sum("size").alias("_words")))
    source_name = F.when(F.col("_name") != "", F.substr("_name", F.lit(2)))
    sizes = buckets.groupBy("_name").agg(F.sum("_words").alias("source_size")).withColumn("_source", source_name)
    targets = source_targets(sizes, weights, ceiling)
    planned = source_plan(targets, blocks, shards, ceiling)
    planned = planned.select("_name", "source_size", "target", "quotas", "_block", "_before", "_wanted")

    earlier = Window.partitionBy("_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
    plan = starts.join(planned, "_name").withColumnsRenamed({"_name": "_plan_name", "_bucket": "_plan_bucket"})

    in_bucket = Window.partitionBy("_name", "_bucket").orderBy("_order", "_id", "size")
    ends = placed.withColumn("_end", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    same = (F.col("_name") == F.col("_plan_name")) & (F.col("_bucket") == F.col("_plan_bucket"))
    joined = ends.join(plan, same).withColumn("_first", F.col("_start") + F.col("_end") - F.col("size"))
    return joined.select(
        *kept_columns(df, RESULTS),
        "size",
        "source_size",
        "target",
        _taken().alias("taken"),
        _copies().alias("copies"),
        F.when(_taken() > 0, _shard_of(F.col("_before") + F.col("_first"))).alias("shard"),
    )


RESULTS = ["size", "source_size", "target", "taken", "copies", "shard"]


def _taken() -> Column:
    """Words of a row at ``_first`` in its source's order that lie in the first ``_wanted`` of the repeated order."""
    rounds = F.floor(F.col("_wanted") / F.greatest("source_size", F.lit(1)))
    rest = F.col("_wanted") - rounds * F.col("source_size")
    return rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_first")))


def _copies() -> Column:
    """``_taken`` in whole rows; the first row of a source stays even if the source wants less than half of it."""
    nearest = F.round(_taken() / F.greatest("size", F.lit(1))).cast("int")
    return F.when((_taken() > 0) & (F.col("_first") == 0), F.greatest(nearest, F.lit(1))).otherwise(nearest)


def _shard_of(word: Column) -> Column:
    """The shard whose running quota covers the block that holds ``word``."""
    block = F.floor(word / F.col("_block"))
    return F.least(F.size(F.filter("quotas", lambda n: n <= block)), F.size("quotas") - 1)


def repeat_rows(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: every row ``copies`` times, with ``columns`` only."""
    chosen = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return chosen.select(*columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which the sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"), (5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shard")
