"""Secrets in texts: known forms, and strings that look random.

Three patterns find assignments to secret names, access keys and long
hexadecimal strings.  Beyond them, every run of key characters that mixes
letters and digits is tested if it is long enough to pass.  Its encoding is inferred from its characters,
and three tests ask whether it could be random in that encoding: chi-squared
for an even use of the alphabet, the number of runs above and below the
middle, and the correlation of neighbours.  Strings that fail one are
ordinary.

For the rest, the chance that ordinary text would look so random is bounded
by the likelihood ratio of ordinary text to an even alphabet.  In ordinary
text some letters and pairs of letters are far more common than others, and
digits and capitals stand together.  The bound falls with every character that
breaks these habits, so long strings need less proof than short ones.  The bounds
of all strings in the table then go through Benjamini-Hochberg, which keeps
the expected share of false finds below a limit.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.columns import held_columns, kept_columns, let, numbers
from logweave.sources.tables import read_table

#: Known forms: kind, pattern, least length, and the pattern's group that the length is of.
FORMS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    # These two take a run of characters whole, so their least length can stand in the pattern.
    ("access", r"AKIA[A-Z0-9]{16,}", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
]
KINDS = [*(form[0] for form in FORMS), "random"]

KEY = "[A-Za-z0-9+/_-]"
#: Ordinary text has codes as random as keys, such as part numbers, but short: beyond this length, the chance that one is
#: longer falls by a factor e with each character.
CODE_LENGTH = 6

#: Encodings, the first that fits is inferred: pattern of the whole string, and alphabet in code order.
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    (r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Kinds of characters, and the shares in which they follow each kind ("" is the start) in ordinary strings.
KINDS_OF_CHARACTERS = ("small", "capital", "digit", "mark")
FOLLOWING = {
    "": (0.5, 0.25, 0.2, 0.05),
    "small": (0.85, 0.05, 0.05, 0.05),
    "capital": (0.3, 0.6, 0.05, 0.05),
    "digit": (0.1, 0.1, 0.7, 0.1),
    "mark": (0.5, 0.25, 0.2, 0.05),
}
#: How rare the letters a to z are at the start of a word (" ") and after each letter, in European languages.
#: A base-36 digit d stands for a share of 2 ** (-d / 2).
LETTER_PAIRS = {
    " ": "8b777bea9mka8986cba7be9hdq",
    "a": "acadmhcm9ke5569ck7a7dehlci",
    "b": "9hgg6hhh7bh6gh3gh8df7hhh8h",
    "c": "9mdm3lm98mfbmm4mkfl86mmmlm",
    "d": "allc4jgl3jlgll4ll9egbiilgl",
    "e": "cj88beflcjh8a6jef44dmeh8fp",
    "f": "bfff9aff7ffeff5ff7f2bfffaf",
    "g": "9kkk6id78kkeh9eek2gidkkkjk",
    "h": "3iii4iii8iiiii5iighagiiihi",
    "i": "8a8a6bbmkhgbc66ghd75jcmkme",
    "j": "afff3fffffffff3dffff7fbfff",
    "k": "9eee4eee7eece8eeee486eeeee",
    "l": "7lk85glm5mm5mm6mmj98bilm9m",
    "m": "5bin4nnn8nne6i59nn9n8jnnnn",
    "n": "bmb47f8md9gfkh9jml765ehmbm",
    "o": "mf6bg86ljol884fbo6da7celkb",
    "p": "8mmj8mlg8mm7klaam2hc9mmm9m",
    "q": "gggggggggggggggggggg0ggggg",
    "r": "5gce5hfo7oaiag3foaabgggobo",
    "s": "cnel4hlb8nigjn6blm648nmnhn",
    "t": "7kkk3kk57kkejj5ik8bfckdkdk",
    "u": "b9ab7afmbmmb56kdm666lmmmma",
    "v": "8ddd2ddd7ddddd6ddddddddddd",
    "w": "7hhh2hh76hhehd6hhcghhhfhhh",
    "x": "ah7h3hhcchhh8hh8hhh3hhhgah",
    "y": "bbbbabbb8bbbbb3bb79bbbbbbb",
    "z": "5fff3fff3ffffffcffffffffff",
}
#: A random string fails a test with about one chance in a thousand.
LARGEST_Z = 3.3


def spans_of(text: Column, kind: str, pattern: str, least: int = 0, group: int = 0) -> Column:
    """Spans (start, end, kind, value) of the leftmost matches that don't overlap, counted in code points.

    The texts between the matches and the matches themselves, taken in turn,
    give every position.  Matches whose ``group`` is shorter than ``least``
    are dropped after that, so they still use up their characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(piece["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), piece["hit"].alias("value"))
        measured = F.regexp_extract(piece["hit"], pattern, group) if group else piece["hit"]
        more = F.when(F.char_length(measured) >= least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], more).alias("spans"))

    spans = F.aggregate(F.slice(pieces, 1, F.size(found)), start, step, lambda state: state["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def _tests(codes: Column, letters: int) -> Column:
    """The largest deviation from randomness, in standard deviations, of codes from 0 to ``letters`` - 1."""
    n = F.size(codes).cast("double")
    squares = F.aggregate(
        F.sequence(F.lit(0), F.lit(letters - 1)),
        F.lit(0.0),
        lambda total, code: total + F.pow(F.size(F.filter(codes, lambda c: c == code)).cast("double"), F.lit(2.0)),
    )
    free = letters - 1
    even = F.pow((squares * letters / n - n) / free, F.lit(1 / 3))
    chi = (even - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))

    first = F.struct(F.lit(-1).alias("last"), *[F.lit(0.0).alias(x) for x in ("runs", "high", "sum", "square", "pairs")])

    def step(s: Column, c: Column) -> Column:
        high = (c * 2 >= letters).cast("int")
        known, x = s["last"] >= 0, c - (letters - 1) / 2
        before = s["last"] - (letters - 1) / 2
        turned = ~known | ((s["last"] * 2 >= letters).cast("int") != high)
        return F.struct(
            c.alias("last"),
            (s["runs"] + turned.cast("int")).alias("runs"),
            (s["high"] + high).alias("high"),
            (s["sum"] + x).alias("sum"),
            (s["square"] + x * x).alias("square"),
            (s["pairs"] + F.when(known, before * x).otherwise(0.0)).alias("pairs"),
        )

    def judged(s: Column) -> Column:
        mean = 2 * s["high"] * (n - s["high"]) / n + 1
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(0.01)))
        return F.greatest(chi, F.abs((s["runs"] - mean) / spread), F.abs(s["pairs"] / F.greatest(s["square"], F.lit(1.0)) * F.sqrt(n)))

    return F.aggregate(codes, first, step, judged)


def _kind(character: str) -> str:
    if character.isdigit():
        return "digit"
    return "mark" if character in "+/" else "small" if character.islower() else "capital"


def ordinary_share(before: str, character: str, both_cases: bool) -> float:
    """The share of ``character`` after ``before`` (empty at the start) in ordinary strings."""
    last, kind = _kind(before) if before else "", _kind(character)
    shares = dict(zip(KINDS_OF_CHARACTERS, FOLLOWING[last]))
    if kind in ("digit", "mark"):
        return shares[kind] / (10 if kind == "digit" else 2)
    in_word = last in ("small", "capital") and (last, kind) != ("small", "capital")
    rarity = int(LETTER_PAIRS[before.lower() if in_word else " "][ord(character.lower()) - ord("a")], 36)
    # Text set in capitals is ordinary too: they count only where both cases are mixed.
    return (shares[kind] if both_cases else shares["small"] + shares["capital"]) * 2 ** (-rarity / 2)


def _surprise(codes: Column, alphabet: str) -> Column:
    """Minus the logarithm of a bound on the chance that an ordinary string looks as random as this one.

    A random string has each encoding with the same chance.  No string is more
    surprising than an ordinary code of its length.
    """
    letters, both_cases = len(alphabet), alphabet.lower() != alphabet
    # In thousandths, for each character (or the start) before and each after it.
    table = numbers(
        [round(-1000 * math.log(letters * ordinary_share(a, b, both_cases))) for a in ("", *alphabet) for b in alphabet]
    )
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("sum"))

    def step(s: Column, c: Column) -> Column:
        return F.struct(c.alias("last"), (s["sum"] + F.get(table, (s["last"] + 1) * letters + c)).alias("sum"))

    total = F.aggregate(codes, start, step, lambda s: s["sum"] / 1000)
    return F.greatest(F.least(total - math.log(len(ENCODINGS)), F.size(codes) - F.lit(float(CODE_LENGTH))), F.lit(0.0))


def _score(value: Column, alphabet: str) -> Column:
    """The surprise of a string in one encoding; null if a test shows that it isn't random there."""
    plain = F.translate(value, "_-", "/+") if len(alphabet) == 64 else F.lower(value)
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return let(codes, lambda c: F.when(_tests(c, len(alphabet)) <= LARGEST_Z, _surprise(c, alphabet)))


def randomness(value: Column) -> Column:
    """How surprising a string would be as ordinary text; null if it isn't random in its encoding."""
    *narrow, (_, widest) = ENCODINGS
    found = _score(value, widest)
    for pattern, alphabet in reversed(narrow):
        found = F.when(F.rlike(value, F.lit(pattern)), _score(value, alphabet)).otherwise(found)
    return found


def candidate_pattern(false_share: float) -> str:
    """Runs of key characters with a letter and a digit, from the shortest that can reach the smallest possible limit."""
    shortest = CODE_LENGTH + max(1, math.ceil(-math.log(false_share)))
    return rf"(?<!{KEY})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){KEY}{{{shortest},}}+"


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets", false_share: float = 0.01) -> DataFrame:
    """Add column ``output``: spans (start, end, kind, value) by start, then kind in the order of KINDS.

    Positions count code points, ends are exclusive.  A null or empty text
    has none.  Random strings that a known form already covers are not listed
    again.  At most ``false_share`` of the random strings are expected to be
    ordinary; the bound is computed over the whole table, whose candidates
    are counted by whole steps of surprise first.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[spans_of(content, *form) for form in FORMS])
    candidates = spans_of(content, "random", candidate_pattern(false_share))
    tested = F.transform(candidates, lambda s: F.struct(s.alias("span"), randomness(s["value"]).alias("surprise")))
    scores = df.select(F.explode(tested).alias("t")).select(F.floor("t.surprise").alias("step"))
    counts = scores.groupBy("step").agg(F.count(F.lit(1)).alias("n")).collect()
    least = discovery_limit({row.step: row.n for row in counts}, false_share)

    def fresh(base: Column) -> Column:
        apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        random = F.filter(tested, lambda t: (t["surprise"] >= least) & apart(t["span"]))
        return F.array_sort(F.concat(base, F.transform(random, lambda t: t["span"])), by_start)

    return df.withColumn(output, let(known, fresh))


def by_start(a: Column, b: Column) -> Column:
    """Order of spans: by start, then by kind."""
    first = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return first.cast("int")


def discovery_limit(counts: dict[int | None, int], false_share: float) -> float:
    """The least surprise at which finds stay below ``false_share``, from counts per whole step of surprise.

    A string of surprise s has a chance of at most exp(-s), so exp(-s) times
    the number of strings tested are expected to reach s by chance.
    """
    tested, reached = sum(counts.values()), 0
    least = math.inf
    for step in sorted((s for s in counts if s is not None), reverse=True):
        reached += counts[step]
        if tested * math.exp(-step) <= false_share * reached:
            least = float(step)
    return least


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones become a single mask.

    Nulls stay null.  Other columns stay as they are, whatever their names.
    """
    found = find_secrets(df.select(*held_columns(df), F.col(text).alias("text")), "text", "secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    content = F.col("text")

    def step(state: Column, s: Column) -> Column:
        between = F.substr(content, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        overlaps = (s["start"] < state["at"]) & (state["at"] > 0)
        done = F.when(overlaps, state["done"]).otherwise(F.concat(state["done"], between, F.lit(mask)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), done.alias("done"))

    masked = F.aggregate("secrets", start, step, lambda s: F.concat(s["done"], F.substr(content, s["at"] + 1)))
    changed = F.when(F.size("secrets") > 0, masked).otherwise(content)
    return found.select(*[changed.alias(c) if c.lower() == text.lower() else kept for c, kept in zip(df.columns, kept_columns(df))])


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < len(FORMS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{form[0]}") for k, form in enumerate(FORMS)
    ]
    digest = F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans_text(F.col("secrets")).alias("spans"))
