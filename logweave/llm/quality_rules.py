"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule is judged once.  The ledger keeps
the measurements and one bit per failed rule, so a policy (a named, versioned
set of rules) is applied by a bit test, and the effect of each rule in it is
computed from counts per failure mask, without reading a text again.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logweave.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE = b"\t\n\x0b\x0c\r "
#: Bytes that begin no character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


@dataclass(frozen=True)
class Rule:
    """A named test of the measurements; ``fails`` is true for texts that break the rule."""

    name: str
    bit: int
    fails: Callable[[], Column]


#: A rule keeps its bit for good, so that stored ledgers stay readable.
RULES = [
    Rule("few_words", 0, lambda: F.col("n_words") < 10),
    Rule("repeated_windows", 1, lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule("many_symbols", 2, lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", 3, lambda: 10 * F.col("n_dup_lines") > 6 * F.col("n_lines")),
    Rule("capitals", 4, lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    Rule("word_length", 5, lambda: F.col("word_chars") > 40 * F.col("n_words")),
]

BASE = ("few_words", "repeated_windows")
#: Rules enforced by each version.  Add a version instead of changing one.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "repeated_lines", "capitals"),
}


def repeated_window_words(codes: np.ndarray, window: int = WINDOW) -> int:
    """How many positions lie in a ``window``-word run that occurs at least twice in ``codes``."""
    runs = codes
    for k in range(1, window):
        if len(codes) <= k:
            return 0
        # A number for each run of k + 1 words, from the number of its first k words and the next word.
        longer = runs[:-1] * (len(codes) + 1) + codes[k:]
        values, runs = np.unique(longer, return_inverse=True)
        if len(values) == len(longer):
            return 0
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(codes), dtype=bool)
    for k in range(window):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; all are 0 for a null or empty one."""
    text = text or b""
    words = text.split()
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, WHITE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(codes),
        len(text) - len(text.translate(None, CAPITALS)),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)


def ledger(df: DataFrame, text: str = "text", failures: str = "failures") -> DataFrame:
    """Add the measurements of ``text`` and the bits of all rules it fails.

    Null and empty texts measure 0 everywhere and fail ``few_words``.  Lines
    are compared as they are, so lines that differ in white space differ.
    """
    taken = {c.lower() for c in [*MEASURES, failures]}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    measured = df.select(*kept, _measures(F.col(text).cast("binary")).alias("_measured"))
    measured = measured.select(*[c for c in measured.columns if c != "_measured"], "_measured.*")
    bits = [F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in RULES]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn(failures, mask)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """True for ledger rows that fail no rule of ``policy``."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_passing(df: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The rows of ``df``, unchanged, whose text fails no rule of ``policy``."""
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), F.col(text).alias("_text"))
    return ledger(rows, "_text").where(passes(policy)).select("_row.*")


def ablation(entries: DataFrame, policy: str, failures: str = "failures") -> DataFrame:
    """For each rule of ``policy``: texts that fail it, and those that would pass without it.

    The ledger is first counted per failure mask, at most two to the number
    of rules, and the rules are judged on these counts alone.
    """
    mask = policy_mask(policy)
    counts = entries.groupBy(F.col(failures).bitwiseAND(F.lit(mask)).alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    enforced = [rule for rule in RULES if mask >> rule.bit & 1]
    judged = counts.agg(
        *[
            F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).alias(f"{kind}_{rule.name}")
            for rule in enforced
            for kind, chosen in (
                ("failed", F.col("mask").bitwiseAND(F.lit(1 << rule.bit)) != 0),
                ("only", F.col("mask") == 1 << rule.bit),
            )
        ]
    )
    per_rule = [
        F.struct(F.lit(r.name).alias("rule"), F.col(f"failed_{r.name}").alias("failed"), F.col(f"only_{r.name}").alias("only"))
        for r in enforced
    ]
    return judged.select(F.inline(F.array(*per_rule)))


def judged_documents(spark: SparkSession, tables_dir: str, policy: str = "v1") -> DataFrame:
    """The ledger of every document with the verdicts of the base rules and of ``policy``."""
    entries = ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "failures",
        "n_lines",
        "n_capitals",
    )
