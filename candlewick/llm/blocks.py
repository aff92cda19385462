"""Corpus-wide counts for documents, without sending a row per word.

Documents are dealt into blocks of bounded size.  Each block asks once for each distinct key (a hash of a word or
shingle) that it holds, and says how often it holds it.  Requests meet by ranges of keys, where counts are summed,
and every block gets its answers back in the order in which it asked.  So a key that every document uses costs one
entry a block, and no task sees all documents of a key.  Keys and counts travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text in a block, on average; one longer document makes its block longer.
BLOCK_BYTES = 2 << 20

REQUEST = "range int, block int, keys binary, counts binary"


def in_blocks(documents: DataFrame, id_col: str, text_col: str, *more: Column) -> tuple[DataFrame, int]:
    """(doc_id, text, more, block) of every row, nulls as empty texts, and the number of blocks, a power of two."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 << max(0, (total // BLOCK_BYTES).bit_length())
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), *more)
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")), blocks


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as planes of bytes, as many as the largest needs; the first byte says how many."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, : data[0]] = planes.T
    return wide.view("<u8").ravel()


def requests(keys: np.ndarray, counts: np.ndarray, block: int, ranges: int, bits: int) -> pa.Table:
    """Sorted distinct keys below ``2**bits`` of a block, cut into ``ranges`` (a power of two) ranges of keys."""
    cuts = np.searchsorted(keys, (np.arange(1, ranges, dtype=np.uint64) << np.uint64(bits - ranges.bit_length() + 1)))
    rows = [
        (i, pack(np.diff(own, prepend=np.uint64(0))), pack(n))
        for i, (own, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts)))
        if len(own)
    ]
    number, packed, totals = zip(*rows) if rows else ((), (), ())
    return pa.table(
        {
            "range": pa.array(number, pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "keys": pa.array(packed, pa.binary()),
            "counts": pa.array(totals, pa.binary()),
        }
    )


def merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All requests of a range: distinct keys, their summed counts, and where each request's keys stand among them."""
    asked = [np.cumsum(unpack(keys.as_py()), dtype=np.uint64) for keys in table["keys"]]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([unpack(counts.as_py()) for counts in table["counts"]])
    totals = np.bincount(at, weights=counts, minlength=len(keys)).astype(np.uint64)
    return keys, totals, np.split(at, np.cumsum([len(own) for own in asked])[:-1])


def ask_corpus(
    rows: DataFrame,
    ask: Callable[[pa.Table], pa.Table],
    answer: Callable[[pa.Table], pa.Table],
    answer_schema: str,
    tell: Callable[[pa.Table, pa.Table], pa.Table],
    result_schema: str,
) -> DataFrame:
    """``ask`` makes a block's requests, ``answer`` the replies of a range, ``tell`` a block's results from its replies.

    Replies hold ``block`` and ``range``; ``tell`` gets them sorted by range.
    """
    asked = rows.groupBy("block").applyInArrow(lambda texts: ask(texts), REQUEST)
    replies = asked.groupBy("range").applyInArrow(lambda table: answer(table), answer_schema)
    return (
        rows.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(lambda texts, told: tell(texts, told.sort_by("range")), result_schema)
    )
