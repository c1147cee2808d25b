"""Ranked lexical search over bit-sliced Bloom signatures.

Documents are taken in small blocks.  A block's signature is a table of bits
with a column for each document: every term sets a few bits of its document's
column, and so do the marks that it occurs twice, four times and so on.  Read
by rows, the table answers a term for all documents of the block at once, and
the answer errs on one side only: a term may seem present, or more frequent,
but never absent.  Weighing these rows and adding them up gives a bound that no
document's score can pass.  Documents whose bound falls short of the best
scores found so far are left out; all others are scored exactly.

Each task keeps the best rows of every query, and those of all tasks are
ranked together, so nothing but the best rows is moved.  Queries are taken
a thousand at a time: their terms are all that is sent to the workers.
"""

import math
from collections.abc import Iterator
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logweave.operators.ranking import top_n_per_group
from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | set(range(128, 256))
_TO_TERMS = bytes(b if b in _TERM_BYTES else 32 for b in range(256)).lower()
#: A block has at most this many documents and, unless it is a single one, bytes.
BLOCK_ROWS, BLOCK_BYTES = 512, 1 << 21
#: Occurrences that a signature tells apart, and the bits that each mark sets.
LEVELS = np.array([1, 2, 4, 8, 16])
PROBES = 3
#: Queries answered in one pass over the documents.
QUERIES_IN_PASS = 1000


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_TERMS).split()


def term_score(weight: np.ndarray, count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score.  It rises with ``count`` and falls with ``damping``."""
    return weight * (1_000_000_000 * count // (1000 * count + 12 * damping))


class Queries:
    """The terms of some queries: ``number`` of each term, and for every query its terms and how often it has them."""

    def __init__(self, texts: list[bytes | None]):
        self.number: dict[bytes, int] = {}
        self.terms, self.times = [], []
        for text in texts:
            found = [self.number.setdefault(t, len(self.number)) for t in terms(text)]
            own, times = np.unique(np.array(found, dtype=np.int64), return_counts=True)
            self.terms.append(own)
            self.times.append(times)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[list[bytes]]]]:
    """Row numbers and terms of a batch's documents, those of like length together."""
    texts = batch.column(1)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        held = np.cumsum(lengths[order[start : start + BLOCK_ROWS]])
        rows = order[start : start + max(1, int(np.searchsorted(held, BLOCK_BYTES, "right")))]
        start += len(rows)
        yield rows, [terms(texts[int(i)].as_py()) for i in rows]


def _query_counts(found: list[list[bytes]], number: dict[bytes, int]) -> np.ndarray:
    """How often each document has each query term."""
    width = len(number) + 1
    at = [np.fromiter(map(number.get, own, repeat(width - 1)), np.int64, len(own)) + i * width for i, own in enumerate(found)]
    return np.bincount(np.concatenate(at), minlength=width * len(found)).reshape(len(found), width)[:, :-1]


class Signature:
    """Bits of a block's terms: a row of the table holds one bit of every document."""

    def __init__(self, found: list[list[bytes]]):
        sizes = [len(own) for own in found]
        hashes = np.fromiter(map(hash, chain.from_iterable(found)), np.int64, sum(sizes)).view(np.uint64)
        # The low bits tell documents apart; terms that agree in all others count as one, which only raises a bound.
        shift = np.uint64(max(1, (len(found) - 1).bit_length()))
        column = np.repeat(np.arange(len(found), dtype=np.uint64), sizes)
        keys, times = np.unique(hashes >> shift << shift | column, return_counts=True)
        column = (keys & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
        fullest = int(np.bincount(column, minlength=1).max()) if len(keys) else 1
        self.shift, self.rows = shift, 1 << (8 * fullest).bit_length()
        table = np.zeros((self.rows, len(found)), dtype=bool)
        for level, least in enumerate(LEVELS):
            often = times >= least
            for row in self._places(keys[often], level):
                table[row, column[often]] = True
        self.table = np.packbits(table, axis=1)
        self.columns = len(found)

    def _places(self, hashes: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """The rows that a term sets for having reached a level."""
        for probe in range(PROBES):
            mixed = (hashes >> self.shift) * np.uint64(0x9E3779B97F4A7C15 + 2 * (PROBES * level + probe))
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            yield (mixed >> np.uint64(32)).astype(np.int64) & (self.rows - 1)

    def answers(self, hashes: np.ndarray) -> np.ndarray:
        """For each term and level the bits of all documents that may have reached it."""
        levels = []
        for level in range(len(LEVELS)):
            first, *others = self._places(hashes, level)
            bits = self.table[first]
            for row in others:
                bits = bits & self.table[row]
            levels.append(bits)
        return np.stack(levels, axis=1)


class Best:
    """The best rows of one query so far: highest score first, then smallest id."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """A row below this score can't get in any more."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def rank_block(
    found: list[list[bytes]], ids: np.ndarray, damping: np.ndarray, queries: Queries, weights: np.ndarray, best: list[Best]
) -> int:
    """Add the rows of a block to the ``best`` of every query; returns how many scores had to be computed."""
    signature, counts = Signature(found), _query_counts(found, queries.number)
    answers = signature.answers(np.fromiter(map(hash, queries.number), np.int64, len(queries.number)).view(np.uint64))
    # A document at one level has fewer occurrences than the next level asks for; the last has no upper end.
    most = np.append(LEVELS[1:] - 1, 1 << 32)
    steps = np.diff(term_score(np.int64(1), most, damping.min()), prepend=0)
    scored = 0
    for own, times, kept in zip(queries.terms, queries.times, best):
        weight = weights[own] * times
        slices = np.unpackbits(answers[own].reshape(len(own) * len(LEVELS), answers.shape[2]), axis=1, count=len(found))
        # The factor covers what single precision may lose.
        bound = np.outer(weight, steps).ravel().astype(np.float32) @ slices.astype(np.float32) * 1.001
        rows = np.flatnonzero(bound >= kept.least())
        if len(rows):
            scores = term_score(weight, counts[np.ix_(rows, own)], damping[rows, None]).sum(axis=1)
            good = scores >= kept.least()
            kept.add(scores[good], ids[rows][good])
            scored += len(rows)
    return scored


def _counted(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals = np.zeros(len(queries.number), dtype=np.int64), np.zeros(2, dtype=np.int64)
        for batch in batches:
            for _, found in _blocks(batch):
                sizes = np.array([len(own) for own in found])
                totals += [np.count_nonzero(sizes), sizes.sum()]
                holding += (_query_counts(found, queries.number) > 0).sum(axis=0)
        met = np.flatnonzero(holding)
        columns = [np.concatenate([[-2, -1], met]), np.concatenate([totals, holding[met]])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["term", "n"])

    rows = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    held = np.array([found.get(t, 0) for t in range(len(queries.number))], dtype=np.int64)
    return found.get(-2, 0), found.get(-1, 0), held


def _answered(docs: DataFrame, texts: list[bytes | None], size: int) -> DataFrame:
    """The best rows (query, id, score) of each query, numbered as in ``texts``; several tasks may give some."""
    queries = Queries(texts)
    documents, all_terms, holding = _counted(docs, queries)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in texts]
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(0)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, found in _blocks(batch):
                sizes = np.array([len(own) for own in found], dtype=np.int64)
                if sizes.any():
                    damping = 75 + 25 * sizes * documents // all_terms
                    rank_block(found, ids[rows], damping, queries, weights, best)
        columns = [
            np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
            np.concatenate([b.ids for b in best]),
            np.concatenate([b.scores for b in best]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query", "id", "score"])

    return docs.mapInArrow(rank, "query long, id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, row_id: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text", best: int = 20,
) -> DataFrame:
    """The ``best`` documents of every query: rows (query id, rank, document id, score).

    Scores weigh rare terms higher and long documents lower; only scores
    above 0 count.  Equal scores are ranked by ascending document id, which is
    a whole number.  Null and empty texts have no terms.  Documents without an
    id count in the statistics but are never found.  A repeated document or
    query row is one of its own.  Other columns are not read.
    """
    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id), F.col(query_text).cast("binary"))
    answers = StructType([asked.schema[0], StructField("rank", LongType()), StructField(row_id, LongType()), StructField("score", LongType())])
    result = docs.sparkSession.createDataFrame([], answers)
    for part in batched(asked.toLocalIterator(), QUERIES_IN_PASS):
        found = _answered(rows, [q[1] for q in part], best)
        ranked = checkpoint(top_n_per_group(found, ["query"], [F.col("score").desc(), F.col("id").asc()], best, "rank"))
        names = docs.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(part)], StructType([StructField("query", LongType()), asked.schema[0]]))
        result = result.union(ranked.join(names, "query").select(F.col(query_id), F.col("rank").cast("long"), "id", "score"))
    return result


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item, to see which texts give its answers away."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumn("rank", F.col("rank").cast("int"))
