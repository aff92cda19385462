"""Candles and anomaly scoring on small hand-built trades."""

import datetime as dt
import pytest
from pyspark.sql import functions as F
from candlewick.plans import trades

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "trade_id string, symbol string, price double, quantity double, side string, event_time timestamp"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_sliding_window_counts_sum_minute_counts(spark, sf001):
    minute = trades.candle_backfill(spark, sf001).select("symbol", "window_start", "trade_count")
    sliding = trades.sliding_candles(spark, sf001)
    expanded = minute.select("symbol", "trade_count",
                             F.explode(F.sequence(F.col("window_start") - F.expr("INTERVAL 4 MINUTES"),
                                                  F.col("window_start"), F.expr("INTERVAL 1 MINUTE"))).alias("w"))
    want = expanded.groupBy("symbol", F.col("w").alias("window_start")).agg(F.sum("trade_count").alias("n"))
    got = sliding.select("symbol", "window_start", F.col("trade_count").alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_candle_laws(spark, sf001):
    c = trades.candle_backfill(spark, sf001)
    eps = 1e-9
    bad = c.where((F.col("low") > F.least("open", "close") + eps) | (F.col("high") < F.greatest("open", "close") - eps)
                  | (F.col("vwap") < F.col("low") * (1 - eps)) | (F.col("vwap") > F.col("high") * (1 + eps))
                  | (F.abs(F.col("buy_volume") + F.col("sell_volume") - F.col("volume")) > eps * F.col("volume") + eps))
    assert bad.count() == 0


def anomaly_rows():
    return [("1", "BTC-USD", 100.0, 1.0, "BUY", T0), ("2", "BTC-USD", 101.0, 1.0, "BUY", T0 + dt.timedelta(seconds=5)),
            ("3", "BTC-USD", 99.0, 1.0, "BUY", T0 + dt.timedelta(seconds=10)),
            ("4", "BTC-USD", 100.0, 500.0, "BUY", T0 + dt.timedelta(seconds=15))]


def test_zscore_bound(spark, sf001):
    scored = trades.hourly_anomalies(spark, sf001)
    counts = trades.candle_backfill(spark, sf001, "5 hours", "1 hour").select("symbol", "window_start", "trade_count")
    j = scored.join(counts, ["symbol", "window_start"])
    assert j.count() == scored.count() > 0
    n = F.col("trade_count")
    assert j.where(F.col("zscore") > (n - 1) / F.sqrt(n) + 1e-9).count() == 0
    assert j.where(n < 20).count() == 0
