"""Captured JSON-lines trade files and configured symbol lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.rows import keep_where
from candlewick.functions.symbols import canonical_symbol
from candlewick.functions.text import strip_whitespace
from candlewick.operators.decode import typed_trade
from candlewick.schemas import TRADE_FIELDS
from candlewick.sources.tables import read_table


def allow_list(symbol_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct canonical symbols of one configured list."""
    return (symbol_lists.where(F.col("list_name") == F.lit(list_name))
            .select(canonical_symbol("spec").alias("symbol")).distinct())


def scan_lines(lines: DataFrame, allowed: DataFrame) -> DataFrame:
    """Decode trade lines and keep those whose symbol is allow-listed.

    Lines are stripped of white space at both ends; empty lines and lines
    that are not JSON objects are skipped.  Fields decode strictly (a field
    of the wrong JSON type is null).  The symbol must appear in the allow
    list exactly as written; a missing symbol is never allowed.  The allow
    list is a semi-join: Spark broadcasts it when its size is under the
    broadcast threshold and shuffles otherwise.
    """
    text = strip_whitespace("line")
    parsed = (lines.select("file_name", "line_no", text.alias("_text"))
              .withColumn("_parsed", J.parse_object(F.col("_text"), TRADE_FIELDS)))
    objects = keep_where(parsed, J.is_object(F.col("_parsed")), *map(F.col, ("file_name", "line_no", "_parsed")))
    trades = objects.select("file_name", "line_no", typed_trade(F.col("_parsed")).alias("t"))
    flat = trades.select("file_name", "line_no", *[F.col(f"t.{f}").alias(f) for f in TRADE_FIELDS])
    return flat.join(allowed, on="symbol", how="left_semi").select("file_name", "line_no", *TRADE_FIELDS)


def replay_scan(spark: SparkSession, data_dir: str, list_name: str = "replay") -> DataFrame:
    """Allow-listed trades of the captured replay lines, ordered by trade time, then file and line."""
    lines = read_table(spark, data_dir, "replay_lines")
    allowed = allow_list(read_table(spark, data_dir, "watch_symbols"), list_name)
    return scan_lines(lines, allowed).orderBy("trade_ts", "file_name", "line_no")
