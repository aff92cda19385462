"""Schemas of the engine's records and tables."""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_FIELDS = ("trade_id", "exchange", "symbol", "price", "quantity", "side", "trade_ts", "ingest_ts")
TEXT_FIELDS = ("trade_id", "exchange", "symbol", "side")
NUMBER_FIELDS = ("price", "quantity")
INTEGER_FIELDS = ("trade_ts", "ingest_ts")

TRADE = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("trade_ts", T.LongType()),
    T.StructField("ingest_ts", T.LongType()),
])

# Shape of a transport record as a Kafka source yields it.
TRANSPORT_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CANDLE_COLUMNS = ("symbol", "window_start", "window_end", "open", "high", "low", "close",
                  "volume", "buy_volume", "sell_volume", "vwap", "trade_count")
CANDLE_KEY = ("symbol", "window_start")

CANDLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("open", "high", "low", "close", "volume", "buy_volume", "sell_volume", "vwap")],
    T.StructField("trade_count", T.LongType()),
])

ANOMALY_COLUMNS = ("symbol", "window_start", "window_end", "metric", "value", "mean", "stddev", "zscore")
ANOMALY_KEY = ("symbol", "window_start", "metric")

ANOMALY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ("value", "mean", "stddev", "zscore")],
])

SUMMARY_COLUMNS = ("symbol", "window_start", "open", "high", "low", "close", "volume", "vwap", "trade_count")

VENUE_FRAME = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

VALID_TRADE = T.StructType([*TRADE.fields,
                            T.StructField("partition", T.IntegerType()),
                            T.StructField("offset", T.LongType()),
                            T.StructField("event_time", T.TimestampType())])

LATE_TRADE = T.StructType([*VALID_TRADE.fields,
                           T.StructField("lag_ms", T.LongType()),
                           T.StructField("newest_event_time", T.TimestampType())])

SCORED_WINDOW = T.StructType([*ANOMALY.fields, T.StructField("flagged", T.BooleanType())])

CHANGE_EVENT = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

SUMMARY = T.StructType([f for f in CANDLE.fields if f.name in SUMMARY_COLUMNS])

KEY_VALUE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
