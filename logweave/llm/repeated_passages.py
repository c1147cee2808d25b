"""Removal of passages that an earlier document holds, by relative Lempel-Ziv parsing.

A document is factored against the text of all documents with smaller ids.
A factor is the longest stretch in which every passage of a given number of
words also starts in an earlier document; factors long enough go.

The reference can't be held in one place, so it is indexed in blocks.  Texts
are cut into blocks by what they say: neighbouring passages belong to one
block while their smallest shingle hash stays the same.  A passage has the
same shingle, its anchor, wherever it occurs.  So a document has to be held
against those blocks only that share an anchor with it, and no other block
can match.  Blocks found whole in an earlier document join a factor at once.
At the boundaries of factors, where blocks share an anchor but differ,
passages are compared one by one.

Rows are spread by anchor, block or passage and counted before they move.  A
document has a key once, so even one that is in every document meets few of a
task's rows, and adaptive execution can split it.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

#: Words in the shingles that anchor a passage.
SHINGLE_WORDS = 16

BLOCK = StructType([
    StructField("start", LongType()), StructField("passages", LongType()),
    StructField("anchor", LongType()), StructField("content", BinaryType()),
])
PASSAGE = StructType([StructField("start", LongType()), StructField("content", BinaryType())])


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each position the smallest of ``reach`` values from there on."""
    size = 1
    while 2 * size <= reach:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (reach - size)], values[reach - size :])


def blocks(text: bytes | None, passage_words: int) -> list[tuple[int, int, int, bytes]]:
    """Rows (start, passages, anchor, content): ``passages`` passages start from word ``start`` on."""
    words = (text or b"").split()
    n = len(words) - passage_words + 1
    if n < 1:
        return []
    shingle = min(SHINGLE_WORDS, passage_words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - shingle + 1, dtype=np.uint64)
    for k in range(shingle):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    anchors = smallest_in_reach(mixed, passage_words - shingle + 1)
    starts = np.append(0, np.flatnonzero(np.diff(anchors)) + 1)
    sizes = np.diff(np.append(starts, n))
    found = zip(starts.tolist(), sizes.tolist(), anchors[starts].view(np.int64).tolist())
    return [(at, size, anchor, _digest(words[at : at + size + passage_words - 1])) for at, size, anchor in found]


def _blocks(text: Column, passage_words: int) -> Column:
    @F.arrow_udf(ArrayType(BLOCK))
    def cut(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(BLOCK.names, b)) for b in blocks(t.as_py(), passage_words)] for t in texts]
        block = pa.struct([("start", pa.int64()), ("passages", pa.int64()), ("anchor", pa.int64()), ("content", pa.binary())])
        return pa.array(rows, pa.list_(block))

    return cut(text)


def _passages(text: Column, spans: Column, passage_words: int) -> Column:
    """Start and digest of every passage that starts in one of the ``spans``."""

    @F.arrow_udf(ArrayType(PASSAGE))
    def listed(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        rows = []
        for value, of in zip(texts, chosen):
            words = value.as_py().split()
            starts = [i for s in of.as_py() for i in range(s["start"], s["start"] + s["passages"])]
            rows.append([{"start": i, "content": _digest(words[i : i + passage_words])} for i in starts])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("content", pa.binary())])))

    return listed(text, spans)


def factors(spans: list[tuple[int, int]], passage_words: int) -> list[tuple[int, int]]:
    """Word ranges (start, end) covered by passages that start in ``spans``, joined where they touch."""
    joined: list[tuple[int, int]] = []
    for start, passages in sorted(spans):
        end = start + passages + passage_words - 1
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def known_spans(rows: DataFrame, passage_words: int) -> DataFrame:
    """Rows (id, key, spans) for texts with a passage that a smaller id holds, from rows (id, key, text).

    ``id`` orders documents and is never null; ``key`` tells texts with one id apart.
    """
    cut = rows.select("id", "key", F.explode(_blocks(F.col("text"), passage_words)).alias("b")).select("id", "key", "b.*")
    # An anchor in one document only can't match; most are, and go here.
    anchors = cut.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    held = checkpoint(cut.join(checkpoint(anchors.where("low < high").select("anchor")), "anchor", "left_semi"))
    first = held.groupBy("anchor", "content").agg(F.min("id").alias("first"))
    varied = first.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("varied"))
    judged = held.join(checkpoint(first.join(varied, "anchor")), ["anchor", "content"])
    whole = judged.where("first < id").select("id", "key", "start", "passages")
    # Where contexts differ, the first document of each gives its passages one by one.
    edges = judged.where("first >= id AND varied").groupBy("id", "key").agg(F.collect_list(F.struct("start", "passages")).alias("spans"))
    single = rows.join(edges, ["id", "key"]).select("id", "key", F.explode(_passages(F.col("text"), F.col("spans"), passage_words)).alias("p"))
    single = single.select("id", "key", "p.*")
    seen = single.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = single.join(seen, "content").where("first < id")
    spans = whole.unionByName(again.select("id", "key", "start", F.lit(1).cast("long").alias("passages")))
    return spans.groupBy("id", "key").agg(F.collect_list(F.struct("start", "passages")).alias("spans"))


def left_over(text: bytes | None, spans: list[tuple[int, int]], passage_words: int) -> tuple[bytes, int, int]:
    """The words outside all factors, joined by one space; the number of words before, and how many went."""
    words = (text or b"").split()
    kept, at = [], 0
    for start, end in factors(spans, passage_words):
        kept += words[at:start]
        at = end
    kept += words[at:]
    return b" ".join(kept), len(words), len(words) - len(kept)


def _left_over(text: Column, spans: Column, passage_words: int) -> Column:
    @F.arrow_udf("text binary, n_words long, n_removed long")
    def rest(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        pairs = [[(s["start"], s["passages"]) for s in of.as_py() or ()] for of in chosen]
        rows = [dict(zip(("text", "n_words", "n_removed"), left_over(t.as_py(), of, passage_words))) for t, of in zip(texts, pairs)]
        return pa.array(rows, pa.struct([("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return rest(text, spans)


def drop_repeated_passages(
    df: DataFrame, row_id: str = "doc_id", text: str = "text", passage_words: int = 50, output: str = "kept"
) -> DataFrame:
    """Add the struct ``output``: the ``text`` that is left, ``n_words`` before, and ``n_removed`` words.

    A word goes if it lies in a passage of ``passage_words`` words that also
    starts in a row with a smaller id; passages are judged on the input, not
    on what is left.  Words are separated by ASCII white space and compared
    as they are; what is left is joined by one space.  Null, empty and short
    texts lose nothing.  Rows with one id don't count against each other, and
    rows without an id lose nothing and cost no other row its words.  Other
    columns stay as they are, except one that is named like ``output``.
    """
    others = [c for c in df.columns if c not in (row_id, text, output)]
    row = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")] if others else []
    packed = df.select(F.col(row_id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("text"), *row)
    named = packed.where(F.col("id").isNotNull())
    # Without other columns both joins with the texts read the same shuffle.
    known = known_spans(named.select("id", "key", "text"), passage_words)
    marked = named.join(known, ["id", "key"], "left").unionByName(packed.where(F.col("id").isNull()), allowMissingColumns=True)
    rest = marked.withColumn("rest", _left_over(F.col("text"), F.col("spans"), passage_words))
    columns = {c: F.col(f"row.`{c}`") for c in others} | {row_id: F.col("id"), text: F.col("text").cast("string")}
    left = F.struct(F.col("rest.text").cast("string").alias("text"), "rest.n_words", "rest.n_removed")
    return rest.select(*[columns[c].alias(c) for c in df.columns if c != output], left.alias(output))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages of 50 words of earlier ones, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("kept.text").cast("binary"), 256)
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", digest.alias("kept_sha256"))
