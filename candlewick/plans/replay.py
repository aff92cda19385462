"""Batch jobs over captured JSON-lines trade files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.config import DEFAULTS
from candlewick.functions.times import millis_to_timestamp
from candlewick.operators import candles as C
from candlewick.operators.contract import SIDES
from candlewick.operators.dedup import dedup_earliest
from candlewick.operators.venues import venue_reject_reason
from candlewick.sources.replay import replay_scan
from pyspark.sql import functions as F


def replay_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed trades of captured JSON-lines files, ordered by trade time."""
    return replay_scan(spark, data_dir)


def replay_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute candles of allow-listed, contract-valid, deduplicated replayed trades."""
    scanned = replay_scan(spark, data_dir)
    valid = scanned.where(venue_reject_reason().isNull()
                          & F.col("exchange").isNotNull() & F.col("ingest_ts").isNotNull()
                          & F.col("side").isin(*SIDES))
    one = dedup_earliest(valid, keys=("trade_id",), order=("ingest_ts", "file_name", "line_no"))
    return C.build_candles(one.withColumn("event_time", millis_to_timestamp("trade_ts")), DEFAULTS.candle_window)
