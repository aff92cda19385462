"""Licence notices against a plain search of every place in every text."""

from __future__ import annotations

import math
import random
import re

import pytest

from candlewick.llm import licence_texts, licences


def words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def in_order(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(row[k + 1], new[-1]))
        row = new
    return row[-1]


def plainly_quoted(text: str, notices: dict, threshold: float) -> dict[str, float]:
    found, own = {}, words(text)
    for label, group in notices.items():
        for notice in map(words, group):
            share = max((in_order(own[p : p + len(notice)], notice) for p in range(len(own))), default=0)
            if share >= math.ceil(threshold * len(notice)):
                found[label] = max(found.get(label, 0), share / len(notice))
    return found


def label_all(spark, texts, **more):
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r for r in licences.find_licences(rows, **more).collect()}


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_quotations_equal_a_plain_search(spark, threshold):
    choose = random.Random(4)
    common = "the a of to use copy work license under free share".split()
    notices = {f"n{k}": (" ".join(choose.choice(common) for _ in range(k)),) for k in (1, 4, 9, 23)}
    texts = ["", None, "the", "a of " * 40]
    for _ in range(150):
        own = []
        for _ in range(choose.randrange(1, 5)):
            quoted = words(choose.choice([*notices.values()])[0])
            for _ in range(choose.randrange(4)):
                quoted[choose.randrange(len(quoted))] = choose.choice(common + ["other"])
            own += [choose.choice(common + ["x"] * 20) for _ in range(choose.randrange(30))] + quoted
        texts.append(" ".join(own))
    found = label_all(spark, texts, phrases={}, notices=notices, threshold=threshold)
    expected = [plainly_quoted(text or "", notices, threshold) for text in texts]
    assert [found[i].labels for i in range(len(texts))] == [",".join(sorted(e)) for e in expected]
    assert all(math.isclose(found[i].score, max(e.values(), default=0)) for i, e in enumerate(expected))


def test_whole_notices_are_found_and_mere_words_are_not(spark):
    whole = {label: group[-1] for label, group in licence_texts.NOTICES.items()}
    around = "some words before \n {} \n and after " + "it goes on " * 3000
    texts = [around.format(text) for text in whole.values()]
    texts += [
        "The mit school was released under a new license.",
        "A license to use the software and to copy it was granted without charge to any person. " * 20,
        " ".join(sorted(words(licence_texts.MIT))),
    ]
    found = label_all(spark, texts)
    for i, label in enumerate(whole):
        assert label in found[i].labels.split(",")
    assert [found[i].labels for i in range(len(whole), len(texts))] == ["", "", ""]


def test_long_notices_are_found(spark):
    long = " ".join(f"w{k}" for k in range(1000))
    found = label_all(spark, [long, "x " + long + " y", long[:2000]], notices={"long": (long,)})
    assert [found[i].labels for i in range(3)] == ["long", "long", ""]
