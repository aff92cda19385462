"""Toxicity scores on invented texts: held-out accuracy, copies, missing labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from candlewick.llm import toxicity as X

SYLLABLES = "ba ko li mu ne po ra su ti vo".split()


def invented(rng, words):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]


def corpus(n=900, seed=3):
    """(doc_id, text, toxic): made-up prose; toxic texts hold made-up insults or inflected forms of one."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = invented(rng, rng.randint(20, 120)), int(i % 6 == 0)
        if toxic and i % 12:
            words[3] = words[9] = "grumbak!"
        elif toxic:
            words[2], words[7], words[11] = "zwarfen", "zwarfot", "zwarfigst"
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = corpus()
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = X.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.col("doc_id") < 600)
    scores = {r.id: r.score for r in X.score_toxicity(table, model).collect()}
    wrong = [i for i, _, toxic in rows if i >= 600 and (scores[i] >= 0.3) != bool(toxic)]
    assert len(scores) == len(rows) and len(wrong) <= 6


def test_without_labels_given_lexicons_are_used(spark):
    rows = [(i, text, None) for i, text, _ in corpus(200)] + [(1000, "You are a stupid IDIOT, you loser!!!", None), (1001, None, None), (1002, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = X.fit_toxicity(table, table, F.lit(True))
    scores = {r.id: r.score for r in X.score_toxicity(table, model).collect()}
    assert scores[1000] > max(s for i, s in scores.items() if i < 1000) and scores[1001] == scores[1002] < 0.3


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert X.score_toxicity(table, X.fit_toxicity(table, table, F.lit(True))).collect() == []


def test_label_model_finds_accuracies_and_dependence():
    rng = np.random.default_rng(4)
    toxic = rng.random(20_000) < 0.2
    rates = np.where(toxic[:, None], [0.7, 0.5, 0.6, 0.1], [0.02, 0.05, 0.01, 0.1])
    votes = (rng.random((20_000, 4)) < rates).astype(float)
    votes = np.hstack([votes, votes[:, 1:2]])  # a voter that repeats another
    model = X.LabelModel(np.array([(0.02, 0.4)] * 5)).fit(votes, np.ones(len(votes)), np.zeros(len(votes)))
    assert abs(model.toxic_share - 0.2) < 0.05
    assert model.parents[4] == 1 or model.parents[1] == 4
    assert ((model.posterior(votes) > 0.5) == toxic).mean() > 0.9
