"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns their tokens.  ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor
costs no more than the work of one stage.

All stages take nulls in any column, empty and very long texts, repeated rows
and empty tables.  Null and blank texts fail the quality rules.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import decode, encode
from logweave.llm.mixing import mix_sources, repeat_rows
from logweave.llm.quality_rules import keep_passing
from logweave.llm.secret_scan import mask_secrets
from logweave.llm.simhash import drop_near_duplicates
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are full of symbols, capitals or equal lines."""
    return keep_passing(docs, "v1")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class: 3-word shingles, at most 2 differing bits."""
    return drop_near_duplicates(docs, words_in_shingle=3, radius=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the masked text."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources' words follow the weights 5, 2 and 1 in turn."""
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    return repeat_rows(mix_sources(whole, (5, 2, 1)), ["_row.*"])


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, with their number and whether they decode to the text again."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode(encode(docs.select("doc_id", "source", "lang", "text"), file), file)
    return coded.select(
        "doc_id",
        "source",
        "lang",
        "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_by_source),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{name}")
    return docs
