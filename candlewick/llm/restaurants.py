"""Log probability of whole texts under a hierarchical Pitman-Yor model of words.

Every preceding word is a restaurant of its own, in which the words that follow it sit at tables.  Restaurants share
parents, whose customers are their tables: one parent for each range of preceding words, so parents grow in number with
the corpus and each hears of about as much text.  A word's probability after another is what its tables there hold,
discounted, plus the restaurant's share for new tables times its probability in the parent; what a parent leaves for new
words goes by the words' counts in the whole corpus.

Seatings are sampled by Gibbs, and predictive probabilities are averaged over the draws.  A range's restaurants and their
parent lie in one task, so draws are from the joint model.  Given the parent's distribution and one auxiliary variable a
restaurant, the words' numbers of tables are independent.  With a discount of one half their distribution has a closed
form, from which any count is seated exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.blocks import REQUEST, ask_corpus, in_blocks, merge, pack, requests, unpack
from candlewick.llm.language import fold
from candlewick.llm.words import WHITE_SPACE, hash_words, mix, text_chunks

# Draws that are forgotten, and draws whose probabilities are averaged.
FORGOTTEN, AVERAGED = 2, 4

# Customers without a table of their own yet count as this many in each restaurant.
STRENGTH = 1.0

# The closed form in ``draw_tables`` holds for this discount only.
DISCOUNT = 0.5

# The word that ends every text, and the one before every text's first.
END = np.uint64(0x454E44)

HALF = np.uint64(32)

# Probabilities travel as logarithms, in so many steps to a power of ten: within 0.03 % of their value.
STEPS = 4096

RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double"


def _block_tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of several texts, each with its end; keys of (word before, word); and each text's first place."""
    words, first = [], [np.zeros(1, np.int64)]
    for _, data, offsets in text_chunks(texts["text"]):
        hashes, starts = hash_words(data, offsets, WHITE_SPACE)
        words.append(np.insert(hashes, starts[1:], END))
        first.append(starts[1:] + np.arange(1, len(starts)) + first[-1][-1])
    words, first = np.concatenate(words), np.concatenate(first)
    before = np.roll(words, 1)
    before[first[:-1]] = END
    return words, (mix(before) >> HALF << HALF) | (words >> HALF), first


def _count_part(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Requests for the training words of each batch."""
    for batch in batches:
        if batch.num_rows:
            words, _, _ = _block_tokens(pa.Table.from_batches([batch]))
            yield from requests(*np.unique(words, return_counts=True), 0, ranges, 64).to_batches()


def _totals(table: pa.Table) -> pa.Table:
    keys, counts, _ = merge(table)
    return pa.table({"tokens": pa.array([int(counts.sum())]), "words": pa.array([len(keys)])})


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """By Stirling's series, from 8 numbers further on."""
    x = n + 9.0
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - np.log(np.multiply.reduce([n + k for k in range(1, 9)]))


def draw_tables(counts: np.ndarray, weight: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Numbers of tables for ``counts`` customers of a word, given the weight of opening a new one.

    With a discount of one half, c customers sit at t tables in (2c-t-1)! / ((c-t)! (t-1)!) * 4**(t-c) weighted ways.
    Tables beyond the first are proposed by the Poisson distribution with the same mode.  The ratio of both is largest
    at the mode, so accepting in proportion to it gives exact draws.
    """
    tables = np.minimum(counts, 1).astype(np.int64)
    left = np.flatnonzero(counts > 1)
    c, a = counts[left].astype(float), 4 * np.maximum(weight[left], 1e-300)
    total = 2 * c - 1 + a
    mode = 2 * a * c / (total + np.sqrt(total**2 - 4 * a * c))
    step = np.log(a) - np.log(mode)
    best = np.clip(np.ceil(mode), 1, c)
    odds = lambda t: t * step + _log_factorial(2 * c - t - 1) - _log_factorial(c - t)
    top = odds(best)
    while len(left):
        t = 1.0 + random.poisson(mode)
        fits = t <= c
        with np.errstate(divide="ignore"):
            fits &= np.log(random.random(len(left))) <= odds(np.minimum(t, c)) - top
        tables[left[fits]] = t[fits]
        left, c, mode, step, top = (x[~fits] for x in (left, c, mode, step, top))
    return tables


def average_predictions(
    keys: np.ndarray, counts: np.ndarray, seed: int, forgotten: int = FORGOTTEN, averaged: int = AVERAGED
) -> tuple[np.ndarray, np.ndarray]:
    """For sorted (word before, word) keys, seen ``counts`` times: probabilities, and shares left for new words.

    A word's full probability is the first plus the second times its probability as a new word.
    """
    random = np.random.default_rng(seed)
    _, context = np.unique(keys >> HALF, return_inverse=True)
    _, word = np.unique(keys & np.uint64(0xFFFFFFFF), return_inverse=True)
    counts = counts.astype(np.int64)
    customers = np.bincount(context, weights=counts)
    tables = np.minimum(counts, 1)
    known, share = np.zeros(len(keys)), np.zeros(len(keys))
    for draw in range(forgotten + averaged):
        arrived = np.bincount(word, weights=tables)
        # The parent's distribution, given that each word it knows has one table there.
        parent = np.where(arrived > 0, random.standard_gamma(np.maximum(arrived - DISCOUNT, DISCOUNT)), 0.0)
        fresh = random.standard_gamma(STRENGTH + DISCOUNT * np.sum(arrived > 0))
        parent, fresh = parent / (parent.sum() + fresh), fresh / (parent.sum() + fresh)
        own_tables = np.bincount(context, weights=tables)
        if draw >= forgotten:
            new = ((STRENGTH + DISCOUNT * own_tables) / (STRENGTH + customers))[context]
            known += (counts - DISCOUNT * tables) / (STRENGTH + customers[context]) + new * parent[word]
            share += new * fresh
        opening = DISCOUNT * random.standard_gamma(STRENGTH / DISCOUNT + own_tables)
        tables = draw_tables(counts, opening[context] * parent[word], random)
    return known / averaged, share / averaged


def _ask(texts: pa.Table, ranges: int) -> pa.Table:
    """Pairs of words go to the first ``ranges`` ranges, words to as many further ones."""
    words, pairs, first = _block_tokens(texts)
    learns = np.repeat(~texts["held_out"].to_numpy(), np.diff(first))
    asked = []
    for keys in (pairs, words):
        distinct, at = np.unique(keys, return_inverse=True)
        counts = np.bincount(at, weights=learns, minlength=len(distinct)).astype(np.uint64)
        asked.append(requests(distinct, counts, texts["block"][0].as_py(), ranges, 64))
    further = pa.array(asked[1]["range"].to_numpy() + np.int32(ranges), pa.int32())
    return pa.concat_tables([asked[0], asked[1].set_column(0, "range", further)])


def _pack_chances(chances: np.ndarray) -> bytes:
    """Probabilities in two bytes each, unless they are tiny; 0 stands for 0."""
    steps = 1 + np.round(-STEPS * np.log10(np.clip(chances, 1e-300, 1.0)))
    return pack(np.where(chances > 0, steps, 0).astype(np.uint64))


def _unpack_chances(data: bytes) -> np.ndarray:
    steps = unpack(data)
    return np.where(steps > 0, 10.0 ** ((1 - steps.astype(np.float64)) / STEPS), 0.0)


def _answer(table: pa.Table, ranges: int) -> pa.Table:
    """For words their counts; for pairs their probabilities, and for each word before the share left for new words."""
    number = table["range"][0].as_py()
    keys, counts, places = merge(table)
    shares = [b""] * len(places)
    if number < ranges:
        known, share = average_predictions(keys, counts, number)
        values = [_pack_chances(known[at]) for at in places]
        shares = [_pack_chances(share[at[_firsts(keys[at])]]) for at in places]
    else:
        values = [pack(counts[at]) for at in places]
    return pa.table(
        {
            "block": table["block"],
            "range": table["range"],
            "values": pa.array(values, pa.binary()),
            "shares": pa.array(shares, pa.binary()),
        }
    )


def _firsts(pairs: np.ndarray) -> np.ndarray:
    """Where each word before begins in sorted pairs."""
    before = pairs >> HALF
    return np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))


def _tell(texts: pa.Table, told: pa.Table, ranges: int, size: int) -> pa.Table:
    words, pairs, first = _block_tokens(texts)
    of_pairs = told.filter(pc.less(told["range"], ranges))
    of_words = told.filter(pc.greater_equal(told["range"], ranges))
    _, at = np.unique(words, return_inverse=True)
    uses = np.concatenate([unpack(x.as_py()) for x in of_words["values"]])[at]
    distinct, at = np.unique(pairs, return_inverse=True)
    starts = _firsts(distinct)
    known, share = (np.concatenate([_unpack_chances(x.as_py()) for x in of_pairs[c]]) for c in ("values", "shares"))
    share = np.repeat(share, np.diff(np.append(starts, len(distinct))))
    chance = known[at] + share[at] * ((uses + np.float64(1)) / size)
    each = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": pa.array(np.diff(first)),
            "n_known": each((uses > 0).astype(np.int64)),
            "logs": each(np.log10(uses + np.float64(1))),
            "score": each(np.log10(chance)),
        }
    )


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts by a model learnt from those that aren't held out.

    Words are runs of anything but ASCII white space, A-Z lowered; each text ends with one more token, so an empty or
    null text has one.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens`` (of all training texts), ``base_score`` (sum of log10 probabilities by counts with one added, an
    unknown word being one more word) and ``score`` (the same by the model).  With nothing to learn from, all words are
    unknown.
    """
    rows, blocks = in_blocks(documents, id_col, text_col, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ranges = max(1, blocks // 4)
    asked = rows.where("NOT held_out").select("text").mapInArrow(partial(_count_part, ranges=ranges), REQUEST)
    sums = asked.groupBy("range").applyInArrow(lambda table: _totals(table), "tokens long, words long")
    tokens, words = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    size = tokens + words + 1
    scored = ask_corpus(
        rows,
        partial(_ask, ranges=ranges),
        partial(_answer, ranges=ranges),
        "block int, range int, values binary, shares binary",
        partial(_tell, ranges=ranges, size=size),
        RESULT,
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(size)))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a seventh of them is held out from training."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), fold("doc_id", 7) == 2)
