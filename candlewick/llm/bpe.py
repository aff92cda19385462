"""Byte-level BPE over whole texts, with token ids packed as little-endian unsigned 32-bit integers.

A text is a concatenation, and so is its encoding, up to the tokens that touch a seam.  That makes encoding a
monoid: encode both halves of a piece, then join them by re-encoding a window of tokens around the seam.  The
window grows until its outer tokens fit their neighbours, that is, until encoding such a pair of tokens gives
the same pair.  A sequence whose neighbours all fit is the encoding of its bytes, so the tokens outside the
window are then final.  Decoding concatenates bytes pairwise up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The public split pattern that belongs to these vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces up to this many bytes are merged directly; longer ones are halved.
LEAF_BYTES = 24

# Encodings of words kept by each Python worker; the store is emptied when it is full.
CACHE_WORDS = 500_000

_NEVER = 1 << 32

_SPACED = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")


class WordCache(dict):
    """Packed ids of the stretches that follow a single space; ``encode`` makes those it lacks.

    The pattern always starts a new piece at a space before a visible character, so a text can be cut
    there, and each stretch between two such cuts has the same ids wherever it stands.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        packed = self[word] = self.encode(" " + word)
        return packed

    def encode_text(self, text: str) -> bytes:
        words = _CUT.split(text) if _SPACED.search(text) else text.split(" ")
        return b"".join([self.encode(words[0]), *map(self.__getitem__, words[1:])])


class TreeEncoder:
    """BPE by merging encodings of halves, for a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fits = lru_cache(100_000)(self._fits)
        self.split = regex.compile(PATTERN).findall

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours with the lowest rank, the leftmost first, until none can be joined."""
        get = self.ranks.get
        if (whole := get(data)) is not None:
            return [whole]
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [get(data[i : i + 2], _NEVER) for i in range(len(data) - 1)]
        while joined and (lowest := min(joined)) != _NEVER:
            i = joined.index(lowest)
            part = parts[i] = parts[i] + parts.pop(i + 1)
            del joined[i]
            if i:
                joined[i - 1] = get(parts[i - 1] + part, _NEVER)
            if i < len(joined):
                joined[i] = get(part + parts[i + 1], _NEVER)
        return [self.ranks[part] for part in parts]

    def _fits(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings in a row."""
        size = 1
        while True:
            window = left[-size:] + right[:size]
            middle = self.merge(b"".join(map(self.tokens.__getitem__, window)))
            before, after = left[:-size], right[size:]
            if (not before or self.fits(before[-1], middle[0])) and (not after or self.fits(middle[-1], after[0])):
                return before + middle + after
            size *= 2

    def encode(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data) if data else []
        half = len(data) // 2
        return self.join(self.encode(data[:half]), self.encode(data[half:]))

    def pack(self, text: str) -> bytes:
        # A space and letters are one piece.
        pieces = [text] if text[1:].isalpha() and text[0] == " " else self.split(text)
        ids = [i for piece in pieces for i in self.encode(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: list[int]) -> bytes:
        parts = list(map(self.tokens.__getitem__, ids))
        while len(parts) > 64:
            parts = [b"".join(parts[i : i + 64]) for i in range(0, len(parts), 64)]
        return b"".join(parts)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def _encoder(name: str) -> tuple[TreeEncoder, WordCache]:
    encoder = TreeEncoder(read_ranks(SparkFiles.get(name)))
    return encoder, WordCache(encoder.pack)


def _encode(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    _, cache = _encoder(name)
    for batch in batches:
        ids = [cache.encode_text(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    encoder, _ = _encoder(name)
    for batch in batches:
        data = [encoder.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "token_ids", "data"])


def share_file(spark: SparkSession, path: str) -> str:
    """Send a driver-side file to every executor; returns the name to pass to ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_texts(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` (packed, binary) of every text; an empty or null text has no ids.

    ``vocabulary`` is the path of a rank file on the driver.  Each text is encoded whole and by itself;
    memory follows the longest text.
    """
    name = share_file(documents.sparkSession, vocabulary)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(partial(_encode, name=name), "doc_id long, token_ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``data``, the bytes that ``token_ids`` stand for, to the columns of ``encode_texts``."""
    name = share_file(encoded.sparkSession, vocabulary)
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(partial(_decode, name=name), "doc_id long, token_ids binary, data binary")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digest of every document's ids and of the bytes they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_texts(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
