"""A quality score learned from preferences between documents.

The Bradley-Terry model gives every document a strength; one is preferred to
another with the logistic of the difference of their strengths.  Here a
strength is a weighted sum of measurements, so fitting it is a logistic
regression on differences of measurements between a good and a bad document.
A quantile of the strengths of labelled documents then becomes the threshold,
and strengths are reported relative to it.

All pairs of a good and a bad labelled document count.  They are never listed:
documents of nearly the same strength meet the others alike, so sums over
narrow ranges of strength give the sums over all pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.quality_rules import ledger
from logweave.operators.joins import bounded_broadcast
from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

#: Score at which a document counts as good.
THRESHOLD = 0.7
#: Weight of the penalty on large weights.
PENALTY = 0.001
#: Ranges of strength by which rows are compared.  Within one the model hardly tells rows apart.
RANGES = 2000
#: Rows that a task goes through in one of the many passes, about.
BLOCK_ROWS = 25_000

#: Merges what a function of (rows, whether they are good) returns for each part of the rows.
Total = Callable[[Callable[[np.ndarray, np.ndarray], Any], Callable[[Any, Any], Any]], Any]


def features() -> dict[str, Column]:
    """Measurements of a text that bear on its quality, none of them unbounded."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.least(F.col("word_chars") / words, F.lit(20.0)),
        "symbols": F.least(F.col("n_symbols") / words, F.lit(1.0)),
        "repeats": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }


@dataclass(frozen=True)
class Model:
    """Weight of each feature, and the strength at which documents pass."""

    weights: dict[str, float]
    passing: float

    def score(self) -> Column:
        """Chance-like score of a row of features; THRESHOLD at the passing strength."""
        strength = sum((F.col(f"_{name}") * weight for name, weight in self.weights.items()), F.lit(0.0))
        return 1 / (1 + F.exp(self.passing - strength - math.log(THRESHOLD / (1 - THRESHOLD))))


def _cells(rows: np.ndarray, good: np.ndarray, weights: np.ndarray, width: float) -> pd.DataFrame:
    """For each label and range of strength the number of rows, and the sums of their measurements and products of two."""
    products = (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), rows.shape[1] ** 2)
    keys = [np.asarray(good, dtype=int), np.floor(rows @ weights / width)]
    return pd.DataFrame(np.column_stack([np.ones(len(rows)), rows, products])).groupby(keys).sum()


def _newton_step(cells: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """Step towards the weights under which good rows are likeliest to be preferred to bad ones, over all such pairs."""
    size = len(weights)
    sides = [cells.loc[side].to_numpy() for side in (1, 0)]
    (n, x, xx), (m, y, yy) = [(s[:, 0], s[:, 1 : size + 1], s[:, size + 1 :]) for s in sides]
    pairs = n.sum() * m.sum()
    doubt = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - (y @ weights / m)[None, :], -500, 500)))
    slope = (x.T @ (doubt @ m) - y.T @ (n @ doubt)) / pairs - PENALTY * weights
    bend = doubt * (1 - doubt)
    both = x.T @ bend @ y
    curve = ((bend @ m) @ xx + (n @ bend) @ yy).reshape(size, size) - both - both.T
    return np.linalg.solve(curve / pairs + PENALTY * np.eye(size), slope)


def _ends(total: Total, weights: np.ndarray) -> tuple[float, float]:
    """The lowest and the highest strength."""
    low, high = total(lambda rows, _: np.array([-(rows @ weights).min(), (rows @ weights).max()]), np.maximum)
    return -low, high


def _ranked(total: Total, weights: np.ndarray, ranks: list[int]) -> np.ndarray:
    """The strengths at ``ranks`` (from 0) in ascending order, found by counting the rows up to ever closer marks."""
    low, high = (np.full(len(ranks), end) for end in _ends(total, weights))
    each = np.arange(len(ranks))
    for _ in range(5):
        marks = np.linspace(low, high, 2001)
        marks[-1] = high
        counts = total(lambda rows, _: np.searchsorted(np.sort(rows @ weights), marks, side="right"), np.add)
        first = (counts > ranks).argmax(axis=0)
        low, high = marks[np.maximum(first - 1, 0), each], marks[first, each]
    return high


def _solve(total: Total) -> tuple[np.ndarray, float]:
    """Weights and passing strength from sums over all rows (see ``fit``)."""
    n, n_good, *sums = total(lambda rows, good: np.array([len(rows), good.sum(), *rows.sum(axis=0)]), np.add)
    size = len(sums)
    if n_good in (0, n):
        return np.zeros(size), 0.0
    mean = np.array(sums) / n
    scale = np.sqrt(total(lambda rows, _: ((rows - mean) ** 2).sum(axis=0), np.add) / n) + 1e-9
    weights = np.zeros(size)
    for _ in range(50):
        low, high = _ends(total, weights / scale)
        width = (high - low) / RANGES or 1.0
        cells = total(lambda rows, good: _cells((rows - mean) / scale, good, weights, width), lambda a, b: a.add(b, fill_value=0))
        step = _newton_step(cells, weights)
        weights = weights + step
        if abs(step).max() < 1e-3 * abs(weights).max():
            break
    weights = weights / scale
    n_bad = int(n - n_good)
    return weights, float(_ranked(total, weights, [n_bad - 1, n_bad]).mean())


def fit(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and passing strength from feature ``rows`` and their labels.

    Every good row is preferred to every bad one.  The loss is convex;
    Newton's steps reach its minimum, and a small penalty keeps the weights
    finite where the labels can be told apart without error.  As many rows
    are below the passing strength as are bad.  Without rows of both kinds
    nothing is preferred and all weights are 0.
    """
    return _solve(lambda part, merge: part(rows, good))


def with_labels(df: DataFrame, labels: DataFrame, row_id: str, most_rows: int = 100_000) -> DataFrame:
    """The labelled rows of ``df``, with their labels.  Up to ``most_rows`` labels are sent to every task, more are shuffled."""
    return df.join(bounded_broadcast(labels, most_rows), row_id)


def train(measured: DataFrame, label: str) -> Model:
    """Fit a model to all rows of features (see ``measure``) with a 0/1 ``label``; other labels are left out.

    Tasks keep the rows as arrays and return sums over them; only the sums
    come together.
    """
    names = list(features())
    labelled = measured.where(F.col(label).isin(0, 1))
    rows = labelled.select(*[F.col(f"_{n}").cast("double") for n in names], (F.col(label) == 1).cast("double"))
    count = rows.count()
    if not count:
        return Model(dict.fromkeys(names, 0.0), 0.0)
    parts = rows.coalesce(math.ceil(count / BLOCK_ROWS)).rdd
    blocks = parts.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, passing = _solve(lambda part, merge: blocks.map(lambda b: part(b[:, :-1], b[:, -1] == 1)).treeReduce(merge))
    finally:
        blocks.unpersist()
    return Model(dict(zip(names, weights.tolist())), passing)


def _blocks(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
    while block := list(islice(rows, 2 * BLOCK_ROWS)):
        yield np.array(block, dtype=float)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the features of ``text``, each named with a leading underscore.  A null text measures like an empty one."""
    measured = ledger(df.withColumn("_text", F.col(text)), "_text").withColumns({f"_{n}": c for n, c in features().items()})
    names = [f"_{n}" for n in features()]
    return measured.select(*[c for c in df.columns if c in measured.columns and c not in names], *names)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels.

    Documents whose id has a checksum of 2 modulo 4 are held out: their labels
    are never seen, so they can measure the model.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = checkpoint(measure(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out)
    model = train(with_labels(docs, labels, "doc_id"), "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
