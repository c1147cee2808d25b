"""Every stage takes odd rows, its decisions show in the next stage's input, and tokens decode to the text."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm.bpe import decode
from tests.conftest import data_dir


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_stages_on_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, good, "en", "a", 5), (2, good.upper().title(), None, None, None), (2, good.upper().title(), None, None, None),
        (None, " ".join(f"free{i}" for i in range(50)), "en", "b", 1), (4, None, "en", "a", 0), (5, "", "en", "a", 0), (6, "a b c d e " * 50, "en", "a", 0),
        # The key is made up for the test.
        (7, " ".join(f"other{i}" for i in range(40)) + " token = '" + "0a" * 20 + "'", "en", "c", 1),
        (8, " ".join(f"long{i}" for i in range(30_000)), "en", "a", 1),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(*r, 3, 4, "x") for r in rows], schema + ", N_WORDS int, size int, secrets string")
    ids = {}
    for name, apply in corpus_pipeline.STAGES:
        out = apply(spark, docs, "")
        if name != "tokens":
            assert out.columns == docs.columns
            assert apply(spark, docs.limit(0), "").count() == 0
        docs = spark.createDataFrame(out.collect(), out.schema)
        ids[name] = Counter(r.doc_id for r in docs.collect())
    assert ids["quality_rules"] == Counter([1, 2, 2, None, 7, 8])
    assert ids["near_duplicates"] == ids["secrets"] == Counter([1, None, 7, 8])
    assert set(ids["mixing"]) <= {1, None, 7, 8} and max(ids["mixing"].values()) <= 3
    assert docs.where("not round_trips").count() == 0


def test_pipeline_over_documents(spark):
    import os

    tokens = corpus_pipeline.run(spark, data_dir("sf0.001"))
    back = decode(tokens, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert back.count() > 0
    assert back.where(~F.col("round_trips") | F.col("decoded").rlike("token = \"[0-9a-f]{24}")).count() == 0
