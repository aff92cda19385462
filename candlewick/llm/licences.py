"""Licence notices in text, by exact phrases and by an exact set-similarity join against known notices.

A notice is quoted where as many consecutive words as it has share at least ``threshold`` of its words with it, in its
order.  Such places are found by a join of word sets.  Texts are cut into blocks of twice the notice's length that
overlap by half, so each place lies whole in one.  A notice's words are ordered by how often the corpus uses them, rarest
first.  A block that holds enough of them must hold one of the first few (prefix filter), enough of the notice's words in
all (length filter), and, counted from the first prefix word it holds, still enough of the rest (positional filter).
Only in blocks passing all three is the order compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.licence_texts import NOTICES
from candlewick.llm.words import NOT_ALPHANUMERIC, hash_word, hash_words, text_chunks

# Phrases that name a licence outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
    " score double"
)


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)[0]


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(vocabulary), dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            hashes, _ = hash_words(data, offsets, NOT_ALPHANUMERIC)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            totals += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
    yield pa.record_batch({"word": pa.array(range(len(vocabulary)), pa.int32()), "n": pa.array(totals)})


class Notice(NamedTuple):
    """A notice by places of its words in the vocabulary."""

    label: str
    text: list[int]
    rarest_first: list[int]
    # How many of its words, in order, a quotation has, and how many different ones a block then holds.
    in_order: int
    in_block: int


def _find(
    batches: Iterator[pa.RecordBatch],
    phrases: list[tuple[list[int], str]],
    vocabulary: np.ndarray,
    notices: list[Notice],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch.column(0), []
        for _, data, offsets in text_chunks(batch.column(1)):
            hashes, first = hash_words(data, offsets, NOT_ALPHANUMERIC)
            places = [[] for _ in range(len(first) - 1)]
            for words, label in phrases:
                n = len(hashes) - len(words) + 1
                if n > 0:
                    hit = np.logical_and.reduce([hashes[k : k + n] == np.uint64(w) for k, w in enumerate(words)])
                    at = np.flatnonzero(hit)
                    text = np.searchsorted(first, at, side="right") - 1
                    for t, p in zip(text[at + len(words) <= first[text + 1]], at[at + len(words) <= first[text + 1]]):
                        places[t].append((int(p - first[t]), label))
            known = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            at = np.flatnonzero(vocabulary[known] == hashes)
            found = _join_blocks(at, known[at], first, notices)
            for t, own in enumerate(places):
                base = {label for _, label in own}
                best = found.get(t, {})
                starts = [p for p, _ in own]
                rows.append(
                    (
                        int(first[t + 1] - first[t]), len(own), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | best.keys())),
                        1.0 if base else max(best.values(), default=0.0),
                    )
                )
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays(
            [ids, *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", *names]
        )


def _shared_in_order(masks: dict[int, int], words: list[int], size: int) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit for each place where a word stands in the notice."""
    full = (1 << size) - 1
    free = full
    for word in words:
        matched = free & masks.get(word, 0)
        free = ((free + matched) | (free - matched)) & full
    return size - free.bit_count()


def _quoted(notice: Notice, places: list[int], words: list[int]) -> int:
    """The most words that a run of the notice's length shares with it in order, if that is enough, else 0."""
    size, best = len(notice.text), 0
    masks: dict[int, int] = {}
    for place, word in enumerate(notice.text):
        masks[word] = masks.get(word, 0) | 1 << place
    own = [(p, w) for p, w in zip(places, words) if w in masks]
    end = 0
    for start, (place, _) in enumerate(own):
        while end < len(own) and own[end][0] < place + size:
            end += 1
        if end - start >= max(notice.in_order, best + 1):
            best = max(best, _shared_in_order(masks, [w for _, w in own[start:end]], size))
        if best == size:
            break
    return best if best >= notice.in_order else 0


def _join_blocks(at: np.ndarray, word: np.ndarray, first: np.ndarray, notices: list[Notice]) -> dict[int, dict[str, float]]:
    """Per text, the labels of the notices that it quotes, with the largest share quoted."""
    found: dict[int, dict[str, float]] = {}
    text = np.searchsorted(first, at, side="right") - 1
    for notice in notices:
        words, needed, half = notice.rarest_first, notice.in_block, len(notice.text)
        rank = {w: k for k, w in enumerate(words)}
        # The two blocks around each prefix word, once each.
        near = np.flatnonzero(np.isin(word, words[: len(words) - needed + 1]))
        number = (at[near] - first[text[near]]) // half
        blocks = {(t, n - back) for t, n in zip(text[near].tolist(), number.tolist()) for back in (0, 1) if n >= back}
        for t, block in blocks:
            start = first[t] + block * half
            low, high = np.searchsorted(at, [start, min(start + 2 * half, first[t + 1])])
            if high - low < notice.in_order:
                continue
            held = {rank[w] for w in word[low:high].tolist() if w in rank}
            if len(held) >= needed and len(words) - min(held) >= needed:
                shared = _quoted(notice, at[low:high].tolist(), word[low:high].tolist())
                if shared:
                    best = found.setdefault(t, {})
                    best[notice.label] = max(best.get(notice.label, 0.0), shared / half)
    return found


def find_licences(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Licences named or quoted in each text.

    Words are runs of ASCII digits, letters (A-Z lowered) and all non-ASCII characters.  Returns per row
    ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and ``last_word``
    (first and last such place, counted in words from 0; null without any), ``base_labels`` (from phrases),
    ``labels`` (with those of notices) and ``score``: 1 with a phrase, else the largest share of a notice
    that is quoted, else 0.  A text without words has no labels and score 0.  Ties and repeated
    rows need no choice: every row is judged by itself.

    The phrases and notices travel with each task, so keep them a short list; what the job sends to the
    driver is one count per notice word and task.  Notices may have any length.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    hashed = [(label, _word_hashes(notice)) for label, group in notices.items() for notice in group]
    vocabulary = np.unique(np.concatenate([words for _, words in hashed]))
    counts = (
        texts.select("text")
        .mapInArrow(partial(_count_words, vocabulary=vocabulary), "word int, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    uses = {row["word"]: row["n"] for row in counts}
    ordered = []
    for label, words in hashed:
        places = np.searchsorted(vocabulary, words).tolist()
        rarest_first = sorted(set(places), key=lambda w: (uses.get(w, 0), w))
        in_order = math.ceil(threshold * len(places))
        # A word that a quotation lacks may be the only one of its kind.
        in_block = max(1, len(rarest_first) - (len(places) - in_order))
        ordered.append(Notice(label, places, rarest_first, in_order, in_block))
    known = [([hash_word(w) for w in phrase.split()], label) for phrase, label in phrases.items()]
    search = partial(_find, phrases=known, vocabulary=vocabulary, notices=ordered)
    return texts.mapInArrow(search, RESULT)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
