"""Prepares a corpus for training: language, repeated passages, near duplicates, personal data, packed sequences.

``run(spark, data_dir)`` takes the ``documents`` table through all stages.  Each stage reads what the one before it
wrote, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.language import UNDETERMINED, identify_languages, train_network
from candlewick.llm.packing import added_tokens, pack_documents
from candlewick.llm.repeats import remove_repeated_lines
from candlewick.llm.similar import similar_groups
from candlewick.llm.surrogates import replace_personal_data, surrogate_key
from candlewick.session import new_run_dir


def _apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` makes of the documents, whose further columns keep out of its way under other names."""
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "n_chars")}
    changed = change(docs.withColumnsRenamed(others))
    return changed.withColumnsRenamed({new: old for old, new in others.items()}).select(*[f"`{c}`" for c in docs.columns])


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; texts that are null or without letters go.  ``lang`` is filled in where it is null.

    Without any labelled text to learn from, ``lang`` stays null.
    """
    network = train_network(docs, F.lit(True))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def label(docs: DataFrame) -> DataFrame:
        kept = identify_languages(docs, network).where(F.col("lang_pred") != UNDETERMINED)
        return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score")

    return _apart(docs, label)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; one that only repeats others goes."""
    return _apart(docs, lambda docs: _measured(remove_repeated_lines(docs)).where("removed_lines = 0 OR text <> ''").drop("removed_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""

    def one_of_each(docs: DataFrame) -> DataFrame:
        keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
        groups = similar_groups(keyed, id_col="_key")
        kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
        return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")

    return _apart(docs, one_of_each)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data, keyed by ``SURROGATE_KEY`` of the environment if it is set."""
    return _apart(docs, lambda docs: _measured(replace_personal_data(docs, surrogate_key())).drop("replaced"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of fixed length, one row per piece of a document."""
    folder = os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", added=added_tokens(f"{folder}/byte_bpe_50k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", keep_readable),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; in between, tables are kept in the session's checkpoint folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
