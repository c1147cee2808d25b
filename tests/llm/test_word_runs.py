"""Runs of words equal a search over all periods and starts."""

import hashlib
import random

from logweave.llm import word_runs
from logweave.llm.word_runs import collapse, runs


def plain_runs(words):
    """Every stretch that a period fits and that can't be extended, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def samples():
    rng = random.Random(3)
    for letters in (1, 2, 3, 5):
        for _ in range(250):
            yield [b"abcde"[k : k + 1] for k in rng.choices(range(letters), k=rng.randint(0, 60))]
    for _ in range(300):
        parts = [rng.choices([b"x", b"y", b"z", b"w"], k=rng.randint(1, 6)) * rng.randint(1, 7) for _ in range(4)]
        yield [word for part in parts for word in part]


def test_runs_equal_a_plain_search():
    for words in samples():
        assert runs(words) == plain_runs(words), words


def test_suffixes_tested_in_parts_give_the_same_runs(monkeypatch):
    monkeypatch.setattr(word_runs, "TESTED", 7)
    for words in list(samples())[::9]:
        assert runs(words) == plain_runs(words), words


def test_only_the_first_period_stays():
    words = b"go a b a b a b a b a stop".split()
    assert runs(words) == [(1, 9, 2)]
    assert collapse(words, runs(words)) == b"go a b stop"


def test_very_long_texts_finish():
    assert runs([b"na"] * 200_000) == [(0, 200_000, 1)]
    rng = random.Random(4)
    words = [b"%d" % rng.randrange(1000) for _ in range(50_000)]
    assert runs(words * 4) == [(0, 200_000, 50_000)]


def test_rows_of_all_kinds(spark):
    rows = [(1, "a a a a a a", 7), (1, "a a a a a a", 7), (None, None, None), (2, "", 0), (3, " \n ", 0), (4, "É é É é É é É é", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, `_row` int").selectExpr("*", "1 AS runs")
    found = word_runs.find_runs(df)
    assert found.columns == ["doc_id", "text", "_row", "n_words", "runs", "collapsed"]
    got = {(r.doc_id, r._row): ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {
        (1, 7): ([(0, 6, 1)], "a"), (None, None): ([], ""), (2, 0): ([], ""), (3, 0): ([], ""), (4, 1): ([(0, 8, 2)], "É é"),
    }
    assert found.count() == len(rows) and word_runs.find_runs(df.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a a a a a a b c b c b c b c z"
    (row,) = word_runs.run_report(spark.createDataFrame([(5, text)], "doc_id long, text string")).collect()
    listed = hashlib.sha256(b"0,6,1\n6,8,2\n").hexdigest()
    assert tuple(row) == (5, 2, 6, 8, 2, 4000, listed, hashlib.sha256(b"a b c z").hexdigest())
    (row,) = word_runs.run_report(spark.createDataFrame([(6, None)], "doc_id long, text string")).collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (6, 0, None, None, None, None, nothing, nothing)
