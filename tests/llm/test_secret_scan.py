"""Known forms equal plain regular expressions; random strings are found and ordinary ones left.

All credentials here are made up for the test.
"""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from logweave.llm import secret_scan as secrets
from tests.conftest import data_dir

FORMS = [
    (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    (r"AKIA[A-Z0-9]+", 20, 0),
    (r"[0-9a-f]+", 24, 0),
]


def plain_spans(text):
    found = []
    for kind, (pattern, least, group) in enumerate(FORMS):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


ODD = [
    None, "", "token", "token=token: abcdefgh", "🙂 Password: 'hunter2hunter2' é SECRET=short api_key==abcdefg",
    "AKIA" + "A1" * 8 + " xAKIAAKIA" + "B" * 16, "f" * 23 + " " + "0a" * 12 + "g" + "0" * 24, "apikey = \"a.b/c+d_e-f\"",
    "token=abcdef" * 200, "pass\nword: abcdefgh", "x" * 60_000 + " secret:abcdef",
]


def test_known_forms_equal_plain_matches(spark):
    df = spark.createDataFrame([(t, 0) for t in ODD], "text string, SECRETS int")
    for row in secrets.find_secrets(df).select("text", secrets.spans_text("secrets").alias("s")).collect():
        known = ",".join(s for s in row.s.split(",") if not s.startswith("random"))
        assert known == plain_spans(row.text), row.text


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=n)) for n in (24, 32, 40, 64) for _ in range(25)]
    ordinary = [
        "internationalisierungsbeauftragter2", "chapter1section2paragraph3", "aaaaaaaaaa1111111111", "2026-01-09-backup-of-home",
        "ENVIRONMENTVARIABLES2", "1234567890123456789012", "z1z1z1z1z1z1z1z1z1z1z1z1", "path/to/some/long/file/name/v2",
    ]
    df = spark.createDataFrame([(f"see {t} there",) for t in keys + ordinary], "text string")
    found = {r.text: r.secrets for r in secrets.find_secrets(df).collect()}
    caught = [t for t in keys if any(s.value.startswith(t[:5]) for s in found[f"see {t} there"])]
    assert len(caught) >= 0.95 * len(keys)
    assert not any(found[f"see {t} there"] for t in ordinary)


LENGTHS = (16, 18, 20, 24, 32)


def test_random_strings_are_found_in_every_encoding(spark):
    rng, rows = random.Random(9), []
    for code, (_, alphabet) in enumerate(secrets.ENCODINGS):
        for n in LENGTHS:
            keys = ("".join(rng.choices(alphabet, k=n)) for _ in range(1000))
            mixed = [k for k in keys if re.search("[0-9]", k) and re.search("[A-Za-z]", k)][:100]
            rows += [(code, n, f"see {k.upper() if code < 2 else k} there") for k in mixed]
    words = ["update", "server", "Version", "report", "backup", "Zeitung", "maison", "release"]
    rows += [(-1, 0, f"see {'-'.join(rng.choices(words, k=3))}{rng.randint(1, 2030)} there") for _ in range(9 * len(rows))]
    found = secrets.find_secrets(spark.createDataFrame(rows, "code int, n int, text string")).selectExpr("code", "n", "size(secrets) > 0 AS hit")
    share = {(r.code, r.n): r.hits / r.all for r in found.groupBy("code", "n").agg(F.count_if("hit").alias("hits"), F.count("*").alias("all")).collect()}
    assert share.pop((-1, 0)) == 0
    assert len(share) == len(LENGTHS) * len(secrets.ENCODINGS) and min(share.values()) >= 0.9, share


def test_masking(spark):
    rows = [(1, "a token = '" + "0a" * 20 + "' b"), (2, None), (3, "plain"), (4, "é🙂 secret=abcdefgh")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    df = df.selectExpr("*", "'mine' AS _text", "1 AS _secrets", "2 AS secrets", "3 AS row")
    assert secrets.mask_secrets(df).columns == df.columns
    assert secrets.mask_secrets(df).select("_text", "_secrets", "secrets", "row").distinct().collect() == [("mine", 1, 2, 3)]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    assert masked == {1: "a [SECRET]' b", 2: None, 3: "plain", 4: "é🙂 [SECRET]"}
    assert secrets.mask_secrets(df.limit(0)).count() == 0


def test_documents_equal_plain_matches(spark):
    for name in ("odd", "sf0.01"):
        docs = {r.doc_id: r.text for r in spark.read.parquet(data_dir(name) + "/documents.parquet").collect()}
        for row in secrets.scanned_documents(spark, data_dir(name)).collect():
            spans = plain_spans(docs[row.doc_id])
            assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
            assert (row.n_assign, row.n_access, row.n_hex) == tuple(spans.count(k + ":") for k in ("assign", "access", "hex"))
