"""Byte-pair encoding and decoding on forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged, so it
marks a certain cut: the text on either side encodes by itself.  The pairs
are read off the vocabulary once.  Texts are cut there, every fragment is
encoded alone, and the ids are concatenated.  Natural text repeats its
fragments, so each worker remembers the ids of short ones and the merge loop
runs once per distinct fragment instead of once per word.

Cuts are used only where the tokenizer's own splitting into pre-tokens has a
boundary too: before white space that follows another character, and between
an ASCII letter and an ASCII character that is not one.

Ids are packed as little-endian unsigned 32-bit integers in one binary
column, the layout in which token shards are stored.
"""

import os
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.sources.tables import read_table

WHITE = b"\t\n\x0b\x0c\r "
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Fragments up to this many bytes are remembered, up to this many in each worker.
REMEMBERED_BYTES, REMEMBERED = 48, 400_000


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 upwards, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def joined_pairs(tokens: list[bytes]) -> set[tuple[int, int]]:
    """Byte pairs that occur inside a token.  Every other pair forces a boundary."""
    return {pair for token in tokens for pair in zip(token, token[1:])}


def _one_of(values) -> bytes:
    return b"[" + b"".join(b"\\x%02x" % v for v in sorted(values)) + b"]"


class Codec(dict):
    """Packed ids of fragments, and the way back.  A missing fragment is encoded when asked for."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte = byte_of_character()
        words = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        plain = {i: bytes(byte[c] for c in t) for t, i in words.items() if i not in added}
        self.token_bytes = np.full(max([*plain, *added]) + 1, b"", dtype=object)
        for i, token in (plain | added).items():
            self.token_bytes[i] = token
        self._compile_cuts(joined_pairs(list(plain.values())))
        self.special = re.compile(b"(" + b"|".join(map(re.escape, added.values())) + b")") if added else None

    def _compile_cuts(self, joined: set[tuple[int, int]]) -> None:
        """Patterns for the fragments between cuts at white space, and for cuts after letters."""
        dark = set(range(256)) - set(WHITE)
        #: Characters that a token can join to white space after them: no cut there.
        held = {a for a in dark for b in WHITE if (a, b) in joined}
        more = b"(?:(?<=" + _one_of(held) + b")" + _one_of(WHITE) + b"+" + _one_of(dark) + b"*)*" if held else b""
        some_white = _one_of(WHITE)
        self.fragments = re.compile(
            some_white + b"*" + _one_of(dark) + b"+" + more + b"|" + some_white + b"+"
        ).findall
        after = {b for b in range(33, 127) if b not in LETTERS and not any((a, b) in joined for a in LETTERS)}
        self.cuts = re.compile(b"(?<=" + _one_of(LETTERS) + b")(?=" + _one_of(after) + b")") if after else None

    def __missing__(self, fragment: bytes) -> bytes:
        parts = self.cuts.split(fragment) if self.cuts else [fragment]
        if len(parts) > 1:
            ids = b"".join([self[part] for part in parts])
        else:
            found = self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
            ids = np.array(found, dtype="<u4").tobytes()
        if len(fragment) <= REMEMBERED_BYTES and len(self) < REMEMBERED:
            self[fragment] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Packed ids of a whole text.  Special strings in it become their own ids."""
        if not text:
            return b""
        if self.special is None or not self.special.search(text):
            return b"".join(map(self.__getitem__, self.fragments(text)))
        parts = self.special.split(text)
        return b"".join(self.encode(part) if i % 2 == 0 else self._special_id(part) for i, part in enumerate(parts))

    def _special_id(self, content: bytes) -> bytes:
        return np.array([self.tokenizer.token_to_id(content.decode())], dtype="<u4").tobytes()

    def decode(self, ids: bytes | None) -> str:
        """The text behind packed ids.  Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.token_bytes[np.frombuffer(ids or b"", dtype="<u4")]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The codec of a tokenizer definition, built once in each worker."""
    return Codec(definition)


def _definition(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of column ``text`` as binary column ``ids``.

    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer
    without a normalizer or added leading space; the Spark driver reads it
    and sends it to the workers.  A null or empty text has no ids.  Equal
    texts get equal ids, and repeated rows stay.
    """
    definition = _definition(df.sparkSession, tokenizer_file)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        encoded = codec(definition.value).encode
        return pa.array([encoded(t) for t in texts.to_pylist()], pa.binary())

    return df.withColumn(ids, packed(F.col(text).cast("binary")))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text behind the packed ids of column ``ids`` as column ``text``.  Null ids give an empty text."""
    definition = _definition(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def unpacked(packed: pa.Array) -> pa.Array:
        decoded = codec(definition.value).decode
        return pa.array([decoded(i) for i in packed.to_pylist()], pa.string())

    return df.withColumn(text, unpacked(F.col(ids)))


def token_digests(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Encode and decode ``text``; add ``n_tokens`` and the SHA-256 of the packed ids and of the decoded text.

    Each text is encoded once, and neither ids nor decoded texts leave the worker.
    """
    definition = _definition(df.sparkSession, tokenizer_file)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        known, rows = codec(definition.value), []
        for value in texts:
            ids = known.encode(value.as_py())
            decoded = known.decode(ids).encode()
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()))
        return pa.array([dict(zip(names, row)) for row in rows], pa.struct([("n_tokens", pa.int64()), *[(n, pa.string()) for n in names[1:]]]))

    kept = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in names]).alias("row")
    return df.select(kept, digests(F.col(text).cast("binary")).alias("found")).select("row.*", "found.*")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digests = token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
