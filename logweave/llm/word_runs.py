"""Runs of repeated words, found in each text's enhanced suffix array.

A run is a stretch of words that repeats with a smallest period and can't be
extended.  The suffixes of a text are sorted, and neighbours that share a
prefix form intervals.  Where an interval splits at depth d, the suffixes i of
its smaller side are tested: if i + d or i - d lies on the other side, a
square of period d starts there and ends its run, since the word after it
differs.  Rotating the square to the left gives the run's start.  A square
whose period is a multiple of a known run's is that same run.

The intervals come from the sorted order alone; no tree is built.  Every
suffix is on a smaller side at most log2(n) times.  Texts in which no five
words in a row occur twice have no run and skip all of this.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and repeats its period at least this often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Suffixes tested at a time.
TESTED = 1 << 20

Run = tuple[int, int, int]


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before (0 for the first).

    The order of the first 2k words follows from that of the first k.  The
    ranks of all steps are kept: they give the shared lengths.
    """
    n, width, steps = len(ids), 1, []
    rank = np.append(np.unique(ids, return_inverse=True)[1], -1)
    while True:
        steps.append((width, rank))
        after = np.full(n, -1, dtype=np.int64)
        after[: n - width] = rank[width:n]
        key = rank[:n] * (n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        different = np.diff(key[order]) != 0
        rank = np.full(n + 1, -1, dtype=np.int64)
        rank[order] = np.append(0, np.cumsum(different))
        width *= 2
        if different.all() or width >= n:
            break
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, dtype=np.int64)
    for width, ranks in reversed(steps):
        same = (ranks[a] == ranks[b]) * width
        a, b = a + same, b + same
        shared[1:] += same
    return order, shared


def splits(shared: np.ndarray) -> np.ndarray:
    """Rows (first, split, end): the sides [first, split) and [split, end) of the order share shared[split] words."""
    found, waiting = [], [(0, 0, 0)]
    for at, depth in enumerate([*shared[1:].tolist(), 0], 1):
        while waiting[-1][0] > depth:
            _, first, split = waiting.pop()
            found.append((first, split, at))
        if depth:
            waiting.append((depth, waiting[-1][2], at))
        else:
            waiting = [(0, at, at)]
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def squares(ids: np.ndarray) -> np.ndarray:
    """Distinct rows (end, period) of all squares whose next word breaks the period."""
    order, shared = suffix_order(ids)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    first, split, end = splits(shared).T
    left_is_smaller = split - first <= end - split
    start = np.where(left_is_smaller, first, split)
    size = np.where(left_is_smaller, split, end) - start
    other = np.where(left_is_smaller, split, first), np.where(left_is_smaller, end, split)
    found = [np.empty((0, 2), dtype=np.int64)]
    parts = np.searchsorted(np.cumsum(size), np.arange(TESTED, size.sum(), TESTED))
    for chosen in np.split(np.arange(len(size)), np.unique(parts)):
        of = np.repeat(chosen, size[chosen])
        nth = np.arange(len(of)) - np.repeat(np.cumsum(size[chosen]) - size[chosen], size[chosen])
        suffix, depth = order[start[of] + nth], shared[split[of]]
        for partner, begin in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < len(ids))
            at = place[np.where(inside, partner, 0)]
            square = inside & (at >= other[0][of]) & (at < other[1][of])
            found.append(np.stack([(begin + 2 * depth)[square], depth[square]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _start(ids: np.ndarray, end: int, period: int) -> int:
    """Where the stretch with this period that ends at ``end`` starts; it holds two periods at least."""
    at, step = end - 2 * period, 64
    while at > 0:
        low = max(0, at - step)
        breaks = np.flatnonzero(ids[low:at] != ids[low + period : at + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        at, step = low, 2 * step
    return 0


def runs(words: list[bytes]) -> list[Run]:
    """All runs of a text as (start, length, period), by start, then period."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    stretches = len(ids) - LEAST_WORDS + 2
    if stretches < 2 or len(numbers) == len(ids):
        return []
    mixed = sum(ids[k : k + stretches] * (0x9E3779B97F4A7C15 * (2 * k + 1) % (1 << 62)) for k in range(LEAST_WORDS - 1))
    if len(np.unique(mixed)) == stretches:
        return []
    found, ending = [], {}
    for end, period in squares(ids).tolist():
        known = ending.setdefault(end, [])
        if any(period % q == 0 and start <= end - 2 * period for start, q in known):
            continue
        start = _start(ids, end, period)
        known.append((start, period))
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], found: list[Run]) -> bytes:
    """The words without what repeats: of each run only the first period stays.  Joined by one space."""
    if not found:
        return b" ".join(words)
    dropped = np.zeros(len(words), dtype=bool)
    for start, length, period in found:
        dropped[start + period : start + length] = True
    return b" ".join([word for word, gone in zip(words, dropped.tolist()) if not gone])


def word_runs(text: Column) -> Column:
    """Struct of ``n_words``, ``runs`` (start, length, period, in words from 0) and the ``collapsed`` text.

    Words are separated by ASCII white space.  A null, empty or blank text
    has no words, no runs and an empty collapsed text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    result = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.binary())])

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = (value.as_py() or b"").split()
            found = runs(words)
            named = [{"start": s, "length": n, "period": p} for s, n, p in found]
            rows.append({"n_words": len(words), "runs": named, "collapsed": collapse(words, found)})
        return pa.array(rows, result)

    return find(text.cast("binary"))


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` (see ``word_runs``) to every row; columns of these names are replaced.

    Repeated rows get the same result, and an empty table stays empty.
    """
    kept = [F.col(f"_row.`{c}`") for c in df.columns if c not in ("n_words", "runs", "collapsed")]
    found = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), word_runs(F.col(text)).alias("_found"))
    return found.select(*kept, "_found.n_words", "_found.runs", F.col("_found.collapsed").cast("string").alias("collapsed"))


def run_report(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among equally long runs the first counts, then the one with the smaller
    period.  Its exponent is its length over its period, in thousandths.
    """
    found = find_runs(df.select(row_id, text), text)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_best", best).select(
        row_id,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_best.start").alias("start"),
        (-F.col("_best.n")).alias("length"),
        F.col("_best.period").alias("period"),
        F.floor(-1000 * F.col("_best.n") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
