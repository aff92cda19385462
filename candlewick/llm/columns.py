"""Keeping an operator's own column names apart from those of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def numbered(documents: DataFrame, *used: str) -> tuple[DataFrame, list[str], list[str]]:
    """The documents with columns named ``c0``, ``c1`` and so on, the new names of ``used``, and all former names."""
    names = documents.columns
    return documents.toDF(*[f"c{i}" for i in range(len(names))]), [f"c{names.index(c)}" for c in used], names
