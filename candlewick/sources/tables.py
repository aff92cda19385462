"""Reading the engine's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``.

    Columns are pruned and filters pushed into the scan by Catalyst, so
    callers select only what they need.
    """
    return spark.read.parquet(table_path(data_dir, name))
