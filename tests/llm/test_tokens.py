"""Encoding, decoding and counting agree with the tokenizer library, text by text."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import bpe, token_counts
from tests.conftest import data_dir

#: Texts made up for the test: odd white space, special strings, contractions, mixed scripts.
ODD = [
    None, "", " ", "\n\n", "a", " a  b   c    ", "voilà  un   été à  \n là", "don't 'tis x's …'s ('s §'s 1's",
    "tab\tand\r\nline\x0bfeed\x0c.", "a b 　 c   d\u0085e", "x<|endoftext|>y <|endoftext|> <|startoftext|>z",
    "<|endoftext|>", "<|endoftext", "naïve café CAFÉ É ΑΣ ΑΣ. İstanbul ß", "數據 ひらがな 한국어 🙂🙂 👩‍👩‍👧",
    "a1b22c333 3.14 1,000", "((((((  )))))) --- ===", "word " * 3000, "x" * 20000, "\x00\x1c\x1f a\x1cb", " ' s 's", "!!'s a''s",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def texts():
    rng = random.Random(5)
    pieces = ["a", "B", "é", "à", " ", "  ", "\n", "\t", "'", "'s", ".", "1", " ", "<|endoftext|>", "the", "…", "字", "_"]
    return ODD + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]


def test_encoding_equals_the_library_and_round_trips(spark, folder):
    file = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, "k int, text string").withColumnRenamed("k", "token_ID")
    got = bpe.decode(bpe.encode(df, file), file).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_every_forced_pair_is_absent_from_all_tokens():
    assert bpe.joined_pairs([b"abc", b"x"]) == {(97, 98), (98, 99)}


def test_documents_have_the_digests_of_the_library(spark, folder):
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()}
    rows = bpe.encoded_documents(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        ids = library.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()


def test_counts_equal_the_library(spark, folder):
    file = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    df = spark.createDataFrame([(t,) for t in texts()], "text string")
    for row in token_counts.count_tokens(df, file).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_document_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()}
    for r in token_counts.document_token_counts(spark, data_dir("odd")).collect():
        n = len(library.encode(docs[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(docs[r.doc_id].encode()), n, n > 2048)


def test_empty_tables(spark, folder):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(empty, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert token_counts.count_tokens(empty, os.path.join(folder, "word_bpe_49k.json")).count() == 0
