"""Encoding trades as transport records for a trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.config import DEFAULTS, Settings
from candlewick.operators.venues import frame_trades, with_reject_reason
from candlewick.schemas import TRADE_FIELDS


def encode_trades(trades: DataFrame) -> DataFrame:
    """``key`` = symbol, ``value`` = JSON object of exactly the eight trade fields.

    Numbers stay JSON numbers and times integers, so decoding the value gives
    the fields back unchanged.
    """
    return trades.select(
        F.col("symbol").alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in TRADE_FIELDS])).alias("value"),
    )


def publish_frames(frames: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Transport records of all trades in venue frames, each for the topic it belongs to.

    Trades that pass every rule go to the trade topic, keyed by symbol.  The others go to the dead-letter topic with
    their frame, venue, id and the first reason.  ``offset`` is the frame's number and ``timestamp`` its receive time.
    """
    trades = with_reject_reason(frame_trades(frames))
    good = F.col("reason").isNull()
    reject = F.struct("frame_id", "venue", "trade_id", "reason")
    return trades.select(
        F.when(good, F.col("symbol")).cast("binary").alias("key"),
        F.when(good, F.to_json(F.struct(*TRADE_FIELDS))).otherwise(F.to_json(reject)).cast("binary").alias("value"),
        F.when(good, F.lit(settings.trade_topic)).otherwise(F.lit(settings.dead_letter_topic)).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("frame_id").alias("offset"),
        F.timestamp_millis("ingest_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str, extra_options: dict | None = None) -> None:
    """Publish key/value records to a Kafka topic (batch).

    Every replica must acknowledge (``acks=all``), the producer is idempotent
    and batches are gzip-compressed.  Needs the Kafka connector on the
    classpath; delivery is at least once.
    """
    writer = (records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
              .write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("kafka.acks", "all")
              .option("kafka.enable.idempotence", "true")
              .option("kafka.compression.type", "gzip")
              .option("kafka.linger.ms", "20"))
    for key, value in (extra_options or {}).items():
        writer = writer.option(key, value)
    writer.save()
