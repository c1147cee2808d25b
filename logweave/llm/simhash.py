"""SimHash near-duplicates by bit-sliced comparison.

A fingerprint takes each bit from the majority of a text's shingle hashes.
Documents with equal fingerprints are one node, so copies cost nothing
further.  Two fingerprints that differ in at most ``radius`` bits agree in
all but ``radius`` of ``radius + 3`` bands; every choice of three bands is a
key, and fingerprints that share a key are compared.

A key that many fingerprints share is too coarse: the bits it leaves open are
cut into bands again, and so on, until few fingerprints are left to a key.  So
no large group is gathered or compared as a whole, and no link is lost.

The comparison is bit-sliced: bit k of many fingerprints lies side by side in
machine words, so one operation updates 64 distances at once in carry-save
counters.  A block of candidates is abandoned once all are beyond the radius.
Only the links to each local component's first member are returned, never all
pairs.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.columns import held_columns, kept_columns, numbers
from logweave.llm.components import components
from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

BITS = 64
SEED = 42
#: Fingerprints compared with one another at a time, and the most that share a key without its being cut again.
CHUNK, CROWDED = 2048, 1024
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, words_in_shingle: int = 3) -> int:
    """The SimHash of a text; 0 if it has no word.

    Words are separated by ASCII white space, with A-Z in lower case.
    Repeated shingles count each time; a shorter text is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(words_in_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words_in_shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t, words_in_shingle) for t in texts.to_pylist()]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all values, 64 values to a word; the last word is filled up with zeros."""
    words = -(-len(values) // BITS)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, words * BITS), dtype=np.uint8)
    planes[:, : len(values)] = bits.T
    return np.packbits(planes, axis=1, bitorder="little").view("<u8")


def close_pairs(values: np.ndarray, radius: int, rows: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of values that differ in at most ``radius`` bits.

    ``rows`` values at a time are held against all from there on.  Counter k
    of the carry-save counters is bit k of 64 distances; a distance that
    passes the counters' range stays marked as too far.
    """
    planes, found = bit_planes(values), []
    digits = int(radius + 1).bit_length()
    for start in range(0, len(values), rows):
        own = values[start : start + rows]
        columns = np.arange(start // BITS, planes.shape[1])
        counters = np.zeros((digits, len(own), len(columns)), dtype=np.uint64)
        far = np.zeros((len(own), len(columns)), dtype=np.uint64)
        for k in range(BITS):
            flip = np.where(own >> np.uint64(k) & np.uint64(1), ALL, np.uint64(0))[:, None]
            carry = planes[k, columns] ^ flip
            for digit in counters:
                carry, digit[...] = digit & carry, digit ^ carry
            far |= carry
            if k % 8 == 7:
                beyond = far | _exceeds(counters, radius)
                open_columns = (beyond != ALL).any(axis=0)
                if not open_columns.all():
                    columns, counters, far = columns[open_columns], counters[:, :, open_columns], far[:, open_columns]
                if not len(columns):
                    break
        if len(columns):
            near = ~(far | _exceeds(counters, radius))
            near = np.unpackbits(np.ascontiguousarray(near).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            i, j = i + start, columns[j // BITS] * BITS + j % BITS
            right = (j > i) & (j < len(values))
            found.append((i[right], j[right]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _exceeds(counters: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the distances above ``radius``, compared digit by digit from the highest."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def star_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value that is linked to a smaller position, and the first value of its local component."""
    i, j = close_pairs(values, radius)
    first = np.arange(len(values))
    while len(i):
        least = np.minimum(first[i], first[j])
        if (first[i] == least).all() and (first[j] == least).all():
            break
        np.minimum.at(first, i, least)
        np.minimum.at(first, j, least)
        first = first[first]
    moved = np.flatnonzero(first != np.arange(len(values)))
    return values[moved], values[first[moved]]


def _chunks(groups: list[np.ndarray]):
    """Whole groups, put together until they fill a chunk."""
    waiting, size = [], 0
    for group in groups:
        if size and size + len(group) > CHUNK:
            yield np.unique(np.concatenate(waiting))
            waiting, size = [], 0
        waiting.append(group)
        size += len(group)
    if waiting:
        yield np.unique(np.concatenate(waiting))


def _linked_in_groups(radius: int):
    def linked(batches):
        for batch in batches:
            groups = [np.array(g, dtype=np.int64).view(np.uint64) for g in batch.column(0).to_pylist()]
            for chunk in _chunks(groups):
                a, b = star_links(chunk, radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return linked


def finer_masks(mask: int, radius: int) -> list[int]:
    """The bits of ``mask`` with those of three more bands: close values that agree in it agree in one of these too."""
    open_bits = [1 << k for k in range(BITS) if not mask >> k & 1]
    edges = np.linspace(0, len(open_bits), radius + 4).astype(int).tolist()
    bands = [sum(open_bits[low:high]) for low, high in zip(edges, edges[1:])]
    return sorted({mask + sum(chosen) for chosen in combinations(bands, 3)})


def close_links(values: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all values of a one-column table within ``radius`` bits of each other.

    ``values`` are distinct 64-bit integers.  The links connect exactly the
    values that a chain of close values connects; they are not all pairs.
    """
    rows = values.select(F.col(values.columns[0]).alias("value"), F.lit(0).alias("mask"))
    masks, links, key = [0], None, ["mask", "key"]
    while masks:
        # A mask is named by its place in the list of all masks of this step.
        choices = [finer_masks(mask, radius) for mask in masks]
        masks = sorted({mask for chosen in choices for mask in chosen})
        signed = numbers([mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks])
        places = F.array(*[numbers([masks.index(mask) for mask in chosen]) for chosen in choices]).cast("array<array<int>>")
        keyed = rows.select("value", F.explode(F.get(places, F.col("mask"))).alias("mask"))
        if len(choices) > 1:
            # Two masks can grow into the same one.
            keyed = keyed.distinct()
        keyed = keyed.withColumn("key", F.col("value").bitwiseAND(F.get(signed, F.col("mask"))))
        shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        crowded = checkpoint(shared.where(F.col("members") > CROWDED).select(*key))
        few = keyed.join(shared.where(F.col("members") <= CROWDED), key).groupBy(*key).agg(F.collect_list("value").alias("members"))
        found = few.select("members").mapInArrow(_linked_in_groups(radius), "a long, b long")
        links = found if links is None else links.unionByName(found)
        if crowded.isEmpty():
            masks = []
        else:
            rows = checkpoint(keyed.join(crowded, key).select("value", "mask"))
    return links


def near_duplicate_classes(
    df: DataFrame, row_id: str = "doc_id", text: str = "text", words_in_shingle: int = 3, radius: int = 2
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (hex) and ``component_id``, the smallest id in its class.

    Texts are in one class if a chain of texts joins them in which
    neighbours' fingerprints differ in at most ``radius`` bits.  Null, empty
    and blank texts have fingerprint 0 and are linked like any other.  A null
    id is never the smallest; a class without ids has a null ``component_id``.
    """
    prints = checkpoint(df.select(F.col(row_id), fingerprints(F.col(text), words_in_shingle).alias("_print")))
    classes = _first_in_class(prints.select("_print", F.col(row_id).alias("_order")), radius)
    return prints.join(classes, "_print").select(
        row_id, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), F.col("_first").alias("component_id")
    )


def _first_in_class(prints: DataFrame, radius: int) -> DataFrame:
    """For every fingerprint the smallest ``_order`` in its class, from rows (_print, _order)."""
    nodes = prints.groupBy("_print").agg(F.min("_order").alias("_least"))
    linked = components(close_links(nodes.select("_print"), radius))
    found = linked.join(nodes, F.col("node") == F.col("_print")).select("node", "component", "_least")
    least = found.groupBy("component").agg(F.min("_least").alias("_reached"))
    reached = found.join(least, "component").select(F.col("node").alias("_print"), "_reached")
    return nodes.join(reached, "_print", "left").select("_print", F.coalesce("_reached", "_least").alias("_first"))


def drop_near_duplicates(
    df: DataFrame, row_id: str = "doc_id", text: str = "text", words_in_shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row of every near-duplicate class: the one with the smallest id, null ids last.

    Rows that share an id but not a text are told apart, so an id that is
    used twice costs no text.  Rows equal in id and text are one.  Other
    columns stay as they are, whatever their names.
    """
    row_hash, check = F.xxhash64(row_id, text).alias("hash"), F.hash(row_id, text).alias("check")
    order = F.struct(F.col(row_id).isNull(), F.col(row_id), row_hash, check)
    prints = checkpoint(df.select(fingerprints(F.col(text), words_in_shingle).alias("_print"), order.alias("_order")))
    first = _first_in_class(prints, radius).select("_first.hash", "_first.check")
    rows = df.select(*held_columns(df), row_hash, check)
    return rows.join(first, ["hash", "check"], "left_semi").dropDuplicates(["hash", "check"]).select(*kept_columns(df))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), words_in_shingle=3, radius=2)
