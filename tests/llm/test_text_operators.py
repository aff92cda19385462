"""Text operators against plain Python, on small rows that include null, empty, repeated and very long texts.

All texts, names, numbers and secrets below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
from collections import Counter
from itertools import combinations

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm import bpe, language, licences, packing, repeats, restaurants, similar, surrogates

WORDS = "the of and river stone cloud silver walks under seven lamps quiet morning garden letters paper".split()
ROW = "doc_id long, text string, score string, removed_lines string, replaced string, lang string"


def table(spark, texts, langs=None):
    """Documents with further columns whose names clash with results."""
    rows = [(i, text, "x", "x", "x", lang) for (i, text), lang in zip(texts, langs or [None] * len(texts))]
    return spark.createDataFrame(rows, ROW)


def invented(seed: int, n: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + str(choose.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    odd = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id"), (5, "é" * 3000 + " 日本語 ½"), (6, invented(1, 30000))]
    return odd + [(10 + i, invented(i % 7, 60) + f" end{i % 3}") for i in range(20)]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def encoding(path):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})


def test_tree_encoding_equals_the_public_library(spark, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    expected = encoding(path)
    rows = bpe.decode_texts(bpe.encode_texts(table(spark, texts), path), path).collect()
    want = Counter((i, tuple(expected.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts)
    assert Counter((r.doc_id, struct.unpack(f"<{len(r.token_ids) // 4}I", r.token_ids), bytes(r.data)) for r in rows) == want


def test_joining_halves_holds_for_random_bytes(tokenizers):
    encoder = bpe.TreeEncoder(bpe.read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken"))
    choose = random.Random(3)
    for _ in range(300):
        data = bytes(choose.choice(b"aabetinghors 19.") for _ in range(choose.randrange(1, 120)))
        assert encoder.encode(data) == encoder.merge(data)


def test_packing_places_every_token_once(spark, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    expected = encoding(path)
    unique = [(i, t) for i, t in dict(texts).items()]
    pieces = packing.pack_documents(table(spark, unique), path).collect()
    for i, text in unique:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*expected.encode_ordinary(text or ""), 1]
        assert b"".join(bytes(p.token_ids) for p in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for places in sequences.values():
        places.sort()
        total = sum(length for _, length in places)
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert total <= packing.CAPACITY
        padding += 0 if total & (total - 1) == 0 else packing.CAPACITY - total
    assert padding < 0.05 * sum(p.length for p in pieces)


def test_licences_by_phrase_and_by_notice(spark):
    rows = licences.find_licences(
        table(spark, [
            (1, "Under the MIT-License. mit license"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "the mit, a licensed school"),
            (5, "word " * 50 + "This work is licensed under the GNU General Public License, version 3."),
        ])
    ).collect()
    found = {r.doc_id: r for r in rows}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (6, 2, 2, 4, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "cc-by-nc", 1.0)
    assert (found[3].n_words, found[3].first_word, found[3].labels, found[3].score) == (0, None, "", 0.0)
    assert found[4].labels == ""
    assert (found[5].base_labels, found[5].labels) == ("gpl", "gpl")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_groups_equal_brute_force(spark, size, percent):
    choose = random.Random(9)
    documents = [(1, None), (2, ""), (3, "a b"), (4, "A  b"), (4, "A  b"), (5, "c")]
    for base in range(4):
        words = invented(base, 70).split()
        for copy in range(12):
            changed = list(words)
            for _ in range(copy % 5):
                changed[choose.randrange(len(changed))] = choose.choice(WORDS)
            documents.append((100 * base + copy + 10, " ".join(changed)))
    sets = {i: shingles(t, size) for i, t in documents}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    rows = similar.similar_groups(table(spark, documents), size, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == Counter((i, len(sets[i]), group[i]) for i, _ in documents)


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage = [invented(50 + k, 20) for k in range(4)]
    short = invented(90, 8)
    documents = [
        (1, "\n".join(["start", *passage, short])), (2, "\n".join([short, invented(91, 30), *passage, "tail"])),
        (3, "\n".join(passage * 2)), (4, None), (5, ""), (6, short), (7, invented(92, 80)),
    ]
    rows = {r.doc_id: r for r in repeats.remove_repeated_lines(table(spark, documents)).collect()}
    assert rows[1].text == documents[0][1] and rows[7].text == documents[6][1] and rows[6].text == short
    assert rows[2].text == "\n".join([short, invented(91, 30), "tail"]) and rows[2].removed_lines == 4
    assert (rows[3].text, rows[4].text, rows[5].text) == ("", None, "")


def test_repeated_rows_share_passages_with_single_ones(spark):
    shared, later = (["\n".join(invented(seed + k, 20) for k in range(4)) for seed in (60, 70)])
    twice = (2, "\n".join([shared, invented(93, 30), later]))
    rows = repeats.remove_repeated_lines(table(spark, [(1, shared), twice, twice, (3, later + "\nend")])).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, shared), *[(2, invented(93, 30) + "\n" + later)] * 2, (3, "end")]


def test_passages_go_whole_where_an_earlier_text_has_one_line_of_them(spark):
    documents = []
    for case in range(12):
        lines = [invented(200 + 3 * case + k, n) for k, n in enumerate((20, 30, 20))]
        documents += [(case, lines[1]), (100 + case, "\n".join(["b", *lines])), (200 + case, "\n".join(["c", *lines, "end"]))]
    rows = repeats.remove_repeated_lines(table(spark, documents)).where("doc_id >= 200").collect()
    assert [r.text for r in rows] == ["c\nend"] * 12


def test_readable_texts_without_any_label_are_kept(spark):
    documents = table(spark, [(1, "some words"), (2, None), (3, "12 + 3"), (4, "слова")])
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.keep_readable(spark, documents, "").collect()) == [(1, None), (4, None)]


def test_surrogates_keep_kind_identity_and_the_rest_of_the_text(spark):
    documents = [
        (1, "Mail ann@site.org or ANN@site.org, call +1 (555) 555-1234 from 10.1.2.3."),
        (2, "ann@site.org bob@site.org password=hunter2secret 4111 1111 1111 1111"),
        (3, "Mrs. Anna Lind met Mr. Lind and г-жа Иванова"), (4, None), (5, ""), (6, "Version 2.0, part 12"),
    ]
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(table(spark, documents), "k").collect()}
    first, again = rows[1].split()[1], rows[1].split()[3].rstrip(",")
    assert first == again == rows[2].split()[0] != rows[2].split()[1]
    for private in ("ann@", "bob@", "555-1234", "10.1.2.3", "hunter2", "4111 1111 1111", "Anna", "Lind", "Иванова"):
        assert not any(private.lower() in (text or "").lower() for text in rows.values())
    assert rows[1].startswith("Mail ") and rows[1].endswith(".") and "+1 (" in rows[1] and "password=" in rows[2]
    given, surname = rows[3].split()[1:3]
    assert given[-1] == "a" and rows[3].split()[5] == surname and "а" <= rows[3].split()[-1][-1] <= "я"
    assert (rows[4], rows[5], rows[6]) == (None, "", "Version 2.0, part 12")


def test_names_are_replaced_at_all_their_places(spark):
    # Made-up people.
    documents = [(1, "Mrs. Anna Lind came. Lind said that Anna, not Linda, left."), (2, "Prof. Dr. Anna Lind and Sir Otto Berg. Berg slept."), (3, "Lind")]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, documents), "k").collect()}
    given, surname = rows[1].text.split()[1:3]
    assert not {given, surname} & {"Anna", "Lind"}
    assert rows[1].text == f"Mrs. {given} {surname} came. {surname} said that {given}, not Linda, left." and rows[1].replaced == 3
    assert rows[2].text.startswith(f"Prof. Dr. {given} {surname} and Sir ") and "Berg" not in rows[2].text and "Otto" not in rows[2].text
    assert rows[3].text == "Lind"


def test_secrets_of_any_characters_are_replaced(spark):
    # Made-up secrets.
    secrets = ["********", "пароль", "密码密码密码", "sk-" + "_" * 20, "ñandúñandú"]
    documents = [(i, f"password: {secret} end") for i, secret in enumerate(secrets)]
    rows = surrogates.replace_personal_data(table(spark, documents), "k").collect()
    new = {r.doc_id: r.text.removeprefix("password: ").removesuffix(" end") for r in rows}
    assert all(new[i] != secret and len(new[i]) == len(secret) for i, secret in enumerate(secrets))


def test_more_values_than_a_format_has_get_distinct_surrogates(spark):
    # Made-up numbers: all there are of two digits.
    numbers = spark.range(100).select(F.lit("ssn").alias("kind"), F.format_string("%02d", "id").alias("value"))
    given = [r.surrogate for r in surrogates._assign(numbers, "k").collect()]
    assert len(set(given)) == 100 and not set(given) & {f"{i:02}" for i in range(100)}


def test_scores_match_counts_and_prefer_known_texts(spark):
    documents = [(i, invented(i % 7, 40)) for i in range(60)] + [(100, None), (101, "zz yy xx"), (101, "zz yy xx")]
    held = {i for i, _ in documents if i % 5 == 0 or i == 101}
    counts = Counter(w for i, t in documents if i not in held for w in [*(t or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    scored = restaurants.score_texts(table(spark, documents), (F.col("doc_id") % 5 == 0) | (F.col("doc_id") == 101)).collect()
    text = dict(documents)
    for row in scored:
        words = [*(text[row.doc_id] or "").encode().lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    held_out = [row for row in scored if row.held_out and row.doc_id != 101]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert len(scored) == len(documents)


def test_language_of_held_out_texts(spark):
    spoken = {"xx": "ka ki ku ratak tikur", "yy": "lo mo lem moleno omel", "zz": "shé ché éshi chésh hésh"}
    choose = random.Random(2)
    documents, langs = [], []
    for i in range(240):
        lang = choose.choice(list(spoken))
        documents.append((i, " ".join(choose.choice(spoken[lang].split()) for _ in range(choose.randrange(8, 200)))))
        langs.append(lang)
    documents += [(900, None), (901, ""), (902, "12 + 34!")]
    rows = table(spark, documents, langs + [None] * 3)
    network = language.train_network(rows, F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r for r in language.identify_languages(rows, network).collect()}
    right = [found[i].lang_pred == langs[i] for i in range(1, 240, 3)]
    assert sum(right) >= 0.97 * len(right)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_gradients_equal_differences():
    import numpy as np

    network = language.ByteNetwork(["a", "b", "c"])
    codes, label = np.random.default_rng(1).integers(97, 103, (6, 5)), np.array([0, 1, 2, 1, 0])

    def loss():
        state, forward, backward = np.zeros((2, 5, language.STATE), np.float32), [], []
        for t in range(6):
            state = network.step(state, np.stack([codes[t], codes[5 - t] + 256]))[0]
            forward.append(state[0])
            backward.insert(0, state[1])
        chance = network.probabilities(np.stack([np.stack(forward), np.stack(backward)]))
        return -np.log(chance[:, np.arange(5), label].astype(float)).mean()

    for weight, gradient in zip(network.weights, network.gradients(codes, label)):
        place = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        kept = weight[place]
        weight[place] = kept + 0.01
        above = loss()
        weight[place] = kept - 0.01
        assert abs((above - loss()) / 0.02 - gradient[place]) < 2e-3
        weight[place] = kept


def test_empty_tables_give_empty_results(spark, tokenizers):
    empty = table(spark, [(1, "x")]).where("false")
    rank_file = f"{tokenizers}/byte_bpe_50k.tiktoken"
    results = [
        bpe.encode_texts(empty, rank_file), packing.pack_documents(empty, rank_file), licences.find_licences(empty),
        similar.similar_groups(empty), repeats.remove_repeated_lines(empty), surrogates.replace_personal_data(empty, "k"),
        restaurants.score_texts(empty, F.lit(False)), language.identify_languages(empty, language.train_network(empty, F.lit(True))),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_digests_are_of_the_ids(spark, tokenizers, tmp_path):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = bpe.token_round_trip(spark, str(tmp_path), tokenizers).first()
    assert row.n_tokens == 2 and row.decoded_sha256 == hashlib.sha256(b"a b").hexdigest()
