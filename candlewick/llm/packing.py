"""Harmonic packing of tokenized documents into sequences of fixed capacity.

A length between capacity / (k + 1) and capacity / k belongs to class k, and every sequence of class k holds
exactly k pieces.  Each task fills the classes of its own documents; nothing is shuffled and no task waits for
another.  A document longer than the capacity first gives whole sequences.  What is left is cut so that it fills
the slots of its classes almost whole, which keeps padding to a few percent.

When a task ends, each class may have one unfinished sequence.  Their pieces, at most one capacity a class, are
laid end to end and cut anew, and the last stretch is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.bpe import PATTERN, read_ranks, share_file

CAPACITY = 2048

# A piece may leave this share of its slot empty; beyond it the document is cut at the next class.
SLACK = 1 / 64

PIECE = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

# One piece: document, start, length, packed ids, tokens of the document.
Piece = tuple[int | None, int, int, bytes, int]


class HarmonicPacker:
    """The open sequences of one task, a class each; ``number`` is the first sequence id to give."""

    def __init__(self, capacity: int, number: int):
        self.capacity, self.number = capacity, number
        self.open: dict[int, list[Piece]] = {}

    def close(self, pieces: list[Piece]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield (*piece, self.number, at)
            at += piece[2]
        self.number += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Place one document; yields the pieces of the sequences that it completes."""
        total, start = len(ids) // 4, 0
        while start < total:
            left = min(total - start, self.capacity)
            k = self.capacity // left
            slot = self.capacity // k
            length = left if slot - left <= slot * SLACK else self.capacity // (k + 1)
            own = self.open.setdefault(self.capacity // length, [])
            own.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(own) == self.capacity // length:
                yield from self.close(self.open.pop(self.capacity // length))

    def finish(self) -> Iterator[tuple]:
        """Lay the unfinished classes end to end; yields the remaining pieces."""
        pieces = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open = {}
        rest = sum(piece[2] for piece in pieces)
        room, own = 0, []
        for doc_id, start, length, ids, total in pieces:
            done = 0
            while done < length:
                if not room:
                    room = self.capacity if rest >= self.capacity else 1 << (rest.bit_length() - 1)
                    rest -= room
                n = min(room, length - done)
                own.append((doc_id, start + done, n, ids[4 * done : 4 * (done + n)], total))
                done += n
                room -= n
                if not room:
                    yield from self.close(own)
                    own = []


def added_tokens(tokenizer_file: str) -> tuple[tuple[str, int], ...]:
    """Texts that a tokenizer's JSON file gives ids of their own, wherever they stand."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file).get("added_tokens", ()))


@lru_cache(1)
def _encoding(name: str, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=read_ranks(SparkFiles.get(name)), special_tokens=dict(added))


def _pack(
    batches: Iterator[pa.RecordBatch], name: str, added: tuple[tuple[str, int], ...], capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(name, added)

    def encode(text: str) -> list[int]:
        if any(token in text for token, _ in added):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
    names = [field.split()[0] for field in PIECE.split(", ")]
    kinds = [pa.binary() if name == "token_ids" else pa.int64() for name in names]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = [*encode(text.as_py() or ""), end_id]
            rows += packer.add(doc_id.as_py(), struct.pack(f"<{len(ids)}I", *ids))
        yield batch_of(rows)
    yield batch_of(list(packer.finish()))


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    end_id: int = 1,
    added: tuple[tuple[str, int], ...] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of tokenized documents, each with its sequence and its place there.

    ``vocabulary`` is the path of a byte-level BPE rank file on the driver, and ``added`` are texts with ids of their
    own (see :func:`added_tokens`).  A document is its ids followed by ``end_id``,
    so an empty or null text is that id alone.  Every id lies in exactly one piece: ``start`` and ``length`` say
    where in the document, ``sequence_id`` and ``offset`` where it went, ``token_ids`` holds the ids (packed as
    little-endian unsigned 32-bit integers).  A sequence has at most ``capacity`` ids, without gaps.  Repeated
    rows are packed as often as they occur.
    """
    name = share_file(documents.sparkSession, vocabulary)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(partial(_pack, name=name, added=added, capacity=capacity, end_id=end_id), PIECE)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of every document was packed, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(documents, f"{folder}/byte_bpe_50k.tiktoken", added=added_tokens(f"{folder}/byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
