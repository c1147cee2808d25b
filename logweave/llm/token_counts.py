"""Token counts through whole-token shortcuts.

Most words of a text are single tokens.  Before the job starts, every
vocabulary string that ends a word is run through the merge loop once; those
that come out as one token are proven whole.  A pre-token found among them
counts one without merging, and only the rest is merged.  Workers remember
the counts of short pieces between white space, where no token can cross.
"""

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.sources.tables import read_table

#: Pieces up to this many bytes are remembered, up to this many in each worker.
REMEMBERED_BYTES, REMEMBERED = 48, 500_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens that the merge loop turns into exactly one token."""
    model = tokenizer.model
    end = model.end_of_word_suffix or ""
    words = (t.removesuffix(end) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(end))
    return frozenset(w for w in words if w and len(model.tokenize(w)) == 1)


class PieceCounts(dict):
    """Number of tokens in each piece of text without ASCII white space, counted when first asked for."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole
        self.merge = self.tokenizer.model.tokenize
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: bytes) -> int:
        text = piece.decode()
        if any(s in text for s in self.special):
            count = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            words = (word for word, _ in self.split(self.normalize(text)))
            count = sum(1 if word in self.whole else len(self.merge(word)) for word in words)
        if len(piece) <= REMEMBERED_BYTES and len(self) < REMEMBERED:
            self[piece] = count
        return count

    def count(self, text: bytes | None) -> int:
        return sum(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=2)
def piece_counts(definition: str, whole: frozenset[str]) -> PieceCounts:
    """The counter of a tokenizer definition, built once in each worker."""
    return PieceCounts(definition, whole)


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of column ``text``; null and empty texts have none.

    ``tokenizer_file`` is the JSON definition of a BPE tokenizer that drops
    white space.  Special strings inside a text count as the library has
    them: one token each.  Begin and end tokens are not counted.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = df.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = piece_counts(*shared.value).count
        return pa.array([count(t) for t in texts.to_pylist()], pa.int64())

    return df.withColumn(output, counted(F.col(text).cast("binary")))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
