"""Measurements equal a plain count; policies and ablations equal a plain loop over the ledger."""

import random
import re
from collections import Counter

from logweave.llm import quality_rules as rules
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(covered),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(["a ", "b ", "é ", "\n", " ", "c|", "D\t"], k=rng.randint(0, 60))) for _ in range(400)]
    return [None, "", "  \n ", "a b c d e a b c d e", "a a a a a a", "x" * 50000, "one two\none two\n\none  two", *made]


def test_measures_equal_a_plain_count(spark):
    df = spark.createDataFrame([(t, 1) for t in texts()], "text string, N_WORDS int")
    got = rules.ledger(df).collect()
    assert len(got) == len(texts())
    for row in got:
        assert {k: row[k] for k in rules.MEASURES} == plain_measures(row.text), row.text


def test_ablation_equals_a_loop(spark):
    entries = rules.ledger(spark.createDataFrame([(t,) for t in texts()], "text string"))
    failures = [r.failures for r in entries.select("failures").collect()]
    mask = rules.policy_mask("v1")
    for row in rules.ablation(entries, "v1").collect():
        bit = 1 << next(r.bit for r in rules.RULES if r.name == row.rule)
        assert row.failed == sum(bool(f & bit) for f in failures)
        assert row.only == sum(f & mask == bit for f in failures)
    assert entries.where(rules.passes("v1")).count() == sum(f & mask == 0 for f in failures)
    none = rules.ledger(spark.createDataFrame([], "text string"))
    assert {(r.failed, r.only) for r in rules.ablation(none, "v1").collect()} == {(0, 0)}


def test_junk_goes_and_good_documents_stay(spark):
    folder = data_dir("sf0.01")
    judged = rules.judged_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(not r.kept for r in judged if r.quality == 0)
    assert all(r.kept or r.base_failed for r in judged if r.quality == 1)
