"""Batch jobs over captured exchange frames and configured symbol lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.config import DEFAULTS
from candlewick.functions.symbols import canonical_symbol
from candlewick.functions.times import millis_to_timestamp
from candlewick.operators import anomalies as A
from candlewick.operators import candles as C
from candlewick.operators import outages
from candlewick.operators import venues as V
from candlewick.operators.dedup import dedup_earliest
from candlewick.operators.publish import encode_trades
from candlewick.sources.tables import read_table

_OUT = ("frame_id", *V.TRADE_OUT_FIELDS)


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venue_frames")


def coinbase_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of captured Coinbase market-trade frames, with taker sides."""
    return V.frame_trades(_frames(spark, data_dir), ("coinbase",)).select(*_OUT)


def binance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of captured Binance aggregate-trade frames, wrapped or bare."""
    return V.frame_trades(_frames(spark, data_dir), ("binance",)).select(*_OUT)


def kraken_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of captured Kraken trade-channel frames."""
    return V.frame_trades(_frames(spark, data_dir), ("kraken",)).select(*_OUT)


def mixed_venue_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of a capture mixing all venues, each frame normalized by its venue name."""
    return V.frame_trades(_frames(spark, data_dir))


def venue_trade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized venue trades that break the trade contract, with the first reason."""
    return V.venue_rejects(V.with_reject_reason(V.frame_trades(_frames(spark, data_dir))))


def published_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized venue trades that meet the contract (what gets published)."""
    return V.publishable(V.with_reject_reason(V.frame_trades(_frames(spark, data_dir))))


def trade_capture_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable venue trades as transport records keyed by symbol."""
    return encode_trades(published_trades(spark, data_dir))


def frame_trades_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published venue trades, one per trade id (lowest ingest_ts, then frame_id), with event time."""
    trades = published_trades(spark, data_dir).drop("venue")
    one = dedup_earliest(trades, keys=("trade_id",), order=("ingest_ts", "frame_id"))
    return one.withColumn("event_time", millis_to_timestamp("trade_ts"))


def frames_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute candles straight from captured frames: normalize, validate, deduplicate, aggregate."""
    return C.build_candles(frame_trades_deduplicated(spark, data_dir), DEFAULTS.candle_window)


def frames_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored 5-minute sliding windows of trades normalized from captured frames."""
    return A.score_windows(frame_trades_deduplicated(spark, data_dir), DEFAULTS.anomaly_window,
                           DEFAULTS.anomaly_slide, DEFAULTS.zscore_threshold, DEFAULTS.min_trades)


def canonical_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured symbol spelling with its canonical BASE-QUOTE form."""
    lists = read_table(spark, data_dir, "watch_symbols")
    return lists.select("list_name", "spec", canonical_symbol("spec").alias("canonical"))


def venue_outages(spark: SparkSession, data_dir: str, min_silence_seconds: float = 40.0) -> DataFrame:
    """When each venue's feed was silent, and for how long."""
    return outages.venue_outages(read_table(spark, data_dir, "venue_frames"), min_silence_seconds)
