"""Shards of equal size through a histogram sort.

Documents are ordered by a key in which equal texts are neighbours.  Shard
boundaries are found by counting, not by sampling: the exact bytes below a
row of candidate keys are summed over all partitions, the candidate nearest
to each target is taken if it is close enough, and otherwise the gap around
the target is probed again, 256 times finer.  Only these sums reach the Spark
driver.  Once the boundaries stand, the documents are exchanged once and each
task sorts one range.  The counts below the boundaries give every range the
slot it starts at.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.columns import held_columns, kept_columns, numbers, position_in
from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

KEY_BITS, PROBE_BITS = 63, 8
#: The lowest bits of a key tell copies of one text apart.
COPY_BITS = KEY_BITS - 5 * PROBE_BITS


@dataclass
class Splitter:
    """A boundary being searched: the bytes that should lie below it, and the gap of keys it lies in."""

    target: float
    low: int = 0
    bits: int = KEY_BITS
    bytes_below: int = 0
    rows_below: int = 0
    found: bool = False


def content_key(text: Column, row_id: Column) -> Column:
    """A key that spreads texts evenly and keeps copies together, each copy with its own key."""
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + COPY_BITS), COPY_BITS)
    return content.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 64 - COPY_BITS))


def find_splitters(sizes: DataFrame, parts: int, tolerance: float) -> list[Splitter]:
    """Boundaries that cut rows (key, size) into ``parts`` ranges of equal total size.

    Each is within ``tolerance`` bytes of its target, or at the row nearest to it.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    splitters = [Splitter(total * i / parts) for i in range(1, parts)]
    while searching := [s for s in splitters if not s.found]:
        gaps = sorted({(s.low, s.bits) for s in searching})
        width = max(gaps[0][1] - PROBE_BITS, 0)
        gap = position_in([low for low, _ in gaps], F.col("key")) - 1
        inside = sizes.select("key", "size", gap.alias("gap")).where("gap >= 0")
        offset = F.col("key") - F.get(numbers([low for low, _ in gaps]), F.col("gap").cast("int"))
        counted = inside.select("gap", F.shiftright(offset, width).alias("probe"), "size")
        counted = counted.where(F.col("probe") < 1 << (gaps[0][1] - width))
        counts: dict[int, list] = {}
        for row in counted.groupBy("gap", "probe").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
            counts.setdefault(row["gap"], []).append((row["probe"], row["size"], row["n"]))
        order = {low: sorted(counts.get(i, [])) for i, (low, _) in enumerate(gaps)}
        for s in searching:
            _narrow(s, order[s.low], width, tolerance)
    return splitters


def _narrow(s: Splitter, probes: list[tuple[int, int, int]], width: int, tolerance: float) -> None:
    """Take the candidate key nearest to the target, or go on in the gap that holds the target."""
    low = s.low
    for probe, size, rows in probes:
        s.low, s.bits = low + (probe << width), width
        if s.bytes_below + size < s.target:
            s.bytes_below, s.rows_below = s.bytes_below + size, s.rows_below + rows
            continue
        before, after = s.target - s.bytes_below, s.bytes_below + size - s.target
        if min(before, after) <= tolerance or rows == 1 or width == 0:
            s.found = True
            if after < before:
                s.low += 1 << width
                s.bytes_below, s.rows_below = s.bytes_below + size, s.rows_below + rows
        return
    s.found, s.low = True, low + (1 << width) * (1 << PROBE_BITS)


def shard_by_bytes(
    df: DataFrame,
    shards: int,
    row_id: str = "doc_id",
    text: str = "text",
    overhead: int = 8,
    tolerance: float = 0.005,
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    A row's size is the UTF-8 length of its text (0 if null) plus
    ``overhead``.  Shards differ from equal size by ``tolerance`` of a shard
    at each end, or by half a row where rows are larger than that.  Copies of
    a text share a shard unless a boundary has to cut their group to stay
    within the tolerance.  Rows equal in id and text stay together, as do
    those of one text without an id.  Other columns stay as they are, except
    those named like a result.

    Every shard is sorted in ranges of about ``range_bytes``, at most 64 of
    them, so use more shards rather than very large ones.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    key = content_key(F.coalesce(text, F.lit("")), F.col(row_id))
    sizes = checkpoint(df.select(key.alias("key"), size.alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = min(64, int(total / shards / range_bytes) + 1)
    found = find_splitters(sizes, shards * ranges, tolerance * total / shards)
    below = [0, *(s.rows_below for s in found)]
    first_slots = [n - below[i - i % ranges] for i, n in enumerate(below)]

    own_range = position_in([s.low for s in found], F.col("key")).cast("int")
    placed = df.select(*held_columns(df), size.alias("size"), key.alias("key"), F.col(row_id).alias("id")).withColumn("range", own_range)
    in_range = F.row_number().over(Window.partitionBy("range").orderBy("key", "id")) - 1
    return placed.select(
        *kept_columns(df, ["size", "shard", "slot"]),
        "size",
        F.floor(F.col("range") / ranges).cast("int").alias("shard"),
        (F.get(numbers(first_slots), F.col("range")) + in_range).alias("slot"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of the text that lies there."""
    placed = shard_by_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
