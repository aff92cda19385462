"""Seatings and predictions of the text model against plain enumeration and a customer-by-customer sampler."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import restaurants


def ways(customers: int) -> dict[int, float]:
    """Weighted ways to seat customers at each number of tables, one customer after another, with discount 1/2."""
    found = {1: 1.0}
    for seated in range(1, customers):
        found = {t: found.get(t - 1, 0.0) + (seated - t / 2) * found.get(t, 0.0) for t in range(1, seated + 2)}
    return found


@pytest.mark.parametrize("customers, weight", [(2, 0.3), (7, 0.8), (7, 40.0), (60, 2.5), (150, 30.0)])
def test_tables_follow_their_exact_distribution(customers, weight):
    n = 40000
    drawn = restaurants.draw_tables(np.full(n, customers), np.full(n, weight), np.random.default_rng(1))
    odds = {t: way * weight**t for t, way in ways(customers).items()}
    total = sum(odds.values())
    seen = Counter(drawn.tolist())
    assert all(abs(seen[t] / n - odd / total) < 0.012 for t, odd in odds.items()) and set(seen) <= set(odds)


def test_large_counts_are_seated():
    counts = np.array([0, 1, 10**6, 10**9, 10**12])
    tables = restaurants.draw_tables(counts, np.array([1.0, 1.0, 5.0, 1e4, 1e-9]), np.random.default_rng(1))
    assert tables[:2].tolist() == [0, 1] and 1 <= tables[2] < 60 and 19000 < tables[3] < 21000 and tables[4] == 1


def plain_predictions(pairs: dict[tuple[int, int], int], draws: int) -> dict[tuple[int, int], float]:
    """Every customer leaves and sits down again, over and over; probabilities are averaged after a tenth of it."""
    choose = random.Random(3)
    seats = {pair: [1] * n for pair, n in pairs.items() if n}
    parent = Counter()
    tables = Counter()
    for (before, word), own in seats.items():
        parent[word] += len(own)
        tables[before] += len(own)
    customers = Counter()
    for (before, _), n in pairs.items():
        customers[before] += n

    def in_parent(word):
        return max(0.0, parent[word] - 0.5) / (1 + sum(parent.values()))

    mean = defaultdict(float)
    for draw in range(draws):
        for (before, word), own in seats.items():
            for _ in range(sum(own)):
                left = choose.choices(range(len(own)), own)[0]
                own[left] -= 1
                if not own[left]:
                    own.pop(left)
                    parent[word] -= 1
                    tables[before] -= 1
                new = (1 + 0.5 * tables[before]) * in_parent(word) if parent[word] else 1.0
                at = choose.choices(range(len(own) + 1), [n - 0.5 for n in own] + [new])[0]
                if at == len(own):
                    own.append(0)
                    parent[word] += 1
                    tables[before] += 1
                own[at] += 1
        if draw >= draws // 10:
            for before, word in pairs:
                own = seats.get((before, word), [])
                new = 1 + 0.5 * tables[before]
                mean[before, word] += (sum(own) - 0.5 * len(own) + new * in_parent(word)) / (1 + customers[before])
    return {pair: total / (draws - draws // 10) for pair, total in mean.items()}


def test_predictions_equal_a_plain_sampler():
    pairs = {(1, 1): 9, (1, 2): 1, (1, 3): 0, (2, 1): 3, (2, 2): 2, (2, 3): 4, (3, 1): 0, (3, 2): 0, (3, 3): 1}
    keys = np.array([before << 32 | word for before, word in pairs], np.uint64)
    known, share = restaurants.average_predictions(keys, np.array([*pairs.values()]), 5, 200, 20000)
    expected = plain_predictions(pairs, 8000)
    assert all(abs(p - expected[pair]) < 0.01 for p, pair in zip(known, pairs))
    # All words together and the share for new ones make up one.
    assert np.allclose(known.reshape(3, 3).sum(axis=1) + share[::3], 1.0)


def test_each_word_before_counts_on_its_own(spark):
    """Made-up pairs: after each of 600 words only one other ever follows, so texts in that order score far higher."""
    texts = [(i, " ".join(f"a{k} b{k}" for k in range(i % 20, 600, 20))) for i in range(80)]
    texts += [(100, "a1 b1 a41 b41"), (101, "a1 b41 a41 b1"), (102, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in restaurants.score_texts(rows, F.col("doc_id") >= 100).collect()}
    assert found[100].base_score == found[101].base_score
    assert found[100].score > found[101].score + 2
    assert found[102].n_tokens == 1 and math.isfinite(found[102].score)
