"""Every stage of the corpus pipeline, input columns with clashing names, and the registered packing query."""

import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm import language, packing, repeats, surrogates

CLASHING = ["_key", "_new", "_names", "_runs", "_lines", "_kept", "_readable", "score", "lang_pred", "removed_lines", "replaced", "key", "text2"]


def prose(seed, lines=12):
    """Made-up lines of ten words each."""
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices(["ba", "ke", "li", "mo", "nu"], k=3)) for _ in range(10)) for _ in range(lines))


def documents(spark, texts):
    rows = [(i, text, "xx", "s", len(text or ""), *[f"{c} {i}" for c in CLASHING]) for i, text in enumerate(texts)]
    names = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *[f"`{c}` string" for c in CLASHING]]
    return spark.createDataFrame(rows, ", ".join(names))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(100, 8)
    # Made-up personal data.
    private = prose(4) + "\nMrs. Anna Lindgren, anna.lindgren@corp.example, wrote this."
    return documents(spark, [prose(1), prose(1) + " end", prose(2) + "\n" + shared, prose(3) + "\n" + shared, private, None, "12 34"])


STAGES = {
    "language": {0, 1, 2, 3, 4},
    "repeated passages": {0, 1, 2, 3, 4, 5, 6},
    "near duplicates": {0, 2, 3, 4, 5, 6},
    "personal data": {0, 1, 2, 3, 4, 5, 6},
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_clean_documents(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    if name == "repeated passages":
        # The second text repeats the first but for its last line, which stays.
        assert rows[1].text == prose(1).split("\n")[-1] + " end" and rows[3].text == prose(3)
    if name == "personal data":
        assert "Lindgren" not in rows[4].text and "lindgren" not in rows[4].text and rows[0].text == prose(1)
    assert set(rows) == STAGES[name]
    for i, r in rows.items():
        assert [r[c] for c in CLASHING] == [f"{c} {i}" for c in CLASHING]


def test_operators_accept_any_further_columns(spark, docs):
    lines = repeats.remove_repeated_lines(docs)
    replaced = surrogates.replace_personal_data(docs, "k")
    assert lines.where("doc_id = 3").first()["_runs"] == "_runs 3" and replaced.where("doc_id = 4").first()["_new"] == "_new 4"


def test_whole_pipeline_packs_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 3, 4}


def test_language_with_few_texts_is_learnt_beside_a_text_repeated_often(spark):
    often = spark.range(60_000).select(F.lit("always the same words").alias("text"), F.lit("aa").alias("lang"))
    rare = spark.createDataFrame([(f"žluť {prose(i, 1)} kůň", "zz") for i in range(50)], "text string, lang string")
    network = language.train_network(often.unionByName(rare), F.lit(True))
    assert network.languages == ["aa", "zz"]


def test_packed_ids_are_those_of_the_tokenizer_file(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["one <|endoftext|> two<|endoftext|>", "<|endoftext|>", "<|endoftext", None, "", "plain text " * 900]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    pieces = packing.packed_documents(spark, str(tmp_path)).collect()
    assert sum(r.length for r in pieces) == sum(map(len, ids))
    for r in pieces:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
