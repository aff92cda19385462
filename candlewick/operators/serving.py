"""Serving queries over the stored candle and anomaly tables.

These are the market summary, candle history, latest price, chart series and
health queries a dashboard or API runs.  Top-N queries use an ordered limit,
which Spark plans as a bounded per-partition top-N followed by a merge, never
a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import CANDLE_COLUMNS, SUMMARY_COLUMNS


def _instant(value) -> F.Column:
    """A UTC instant given as a datetime (naive means UTC) or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def latest_per_symbol(candles: DataFrame, columns=SUMMARY_COLUMNS, keys=("symbol",)) -> DataFrame:
    """Per symbol (or per ``keys``), its candle with the greatest window start.

    An aggregate rather than a ranking window: one partial row per key and
    input partition crosses the shuffle, so a symbol holding most candles
    never lands whole in one task.  Window starts are unique per key, so
    every ``max_by`` picks the same candle.
    """
    keys = list(keys)
    values = [c for c in columns if c not in (*keys, "window_start")]
    out = [*keys, *[c for c in columns if c not in keys]]
    return (candles.groupBy(*keys)
            .agg(F.max("window_start").alias("window_start"),
                 *[F.max_by(c, "window_start").alias(c) for c in values])
            .select(*out))


def symbol_summary(candles: DataFrame) -> DataFrame:
    """Nine-column market summary, one row per symbol, ordered by symbol."""
    return latest_per_symbol(candles).orderBy("symbol")


def symbol_candles(candles: DataFrame, symbol: str, limit: int = 300) -> DataFrame:
    """The last ``limit`` candles of a symbol, oldest first.

    The symbol is upper-cased but not otherwise canonicalized; ``limit`` must
    lie in 1..2000.
    """
    if not 1 <= int(limit) <= 2000:
        raise ValueError("limit must be between 1 and 2000")
    newest = (candles.where(F.col("symbol") == F.upper(F.lit(symbol)))
              .orderBy(F.col("window_start").desc()).limit(int(limit)))
    return newest.orderBy("window_start").select(*CANDLE_COLUMNS)


def recent_anomalies(anomalies: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most recent anomalies, newest window first (ties by symbol, metric)."""
    if not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    cols = ["symbol", "window_start", "window_end", "metric", "value", "mean", "stddev", "zscore", "detected_at"]
    return (anomalies.orderBy(F.col("window_start").desc(), "symbol", "metric")
            .limit(int(limit)).select(*cols))


def latest_close(candles: DataFrame, symbol: str) -> DataFrame:
    """The symbol's close at the newest window of the whole table; no row if it did not trade then."""
    newest = candles.agg(F.max("window_start").alias("_w"))
    # One row by construction, so broadcasting it is always safe.
    return (candles.where(F.col("symbol") == F.lit(symbol))
            .join(F.broadcast(newest), F.col("window_start") == F.col("_w"))
            .select("close"))


def candle_series(candles: DataFrame, symbol: str, columns, start=None, end=None,
                  as_of=None, default_minutes: int = 15) -> DataFrame:
    """One symbol's candles with ``start <= window_start <= end``, ascending, as ``time`` plus ``columns``.

    Without a range, the ``default_minutes`` ending at ``as_of`` are used.
    """
    if start is None or end is None:
        if as_of is None:
            raise ValueError("give start and end, or as_of")
        end_c = _instant(as_of)
        start_c = end_c - F.expr(f"INTERVAL {int(default_minutes)} MINUTES")
    else:
        start_c, end_c = _instant(start), _instant(end)
    return (candles.where((F.col("symbol") == F.lit(symbol))
                          & (F.col("window_start") >= start_c) & (F.col("window_start") <= end_c))
            .select(F.col("window_start").alias("time"), *columns)
            .orderBy("time"))


def anomalies_in_range(anomalies: DataFrame, start, end, limit: int = 100) -> DataFrame:
    """The newest ``limit`` anomalies whose window starts within ``[start, end]``."""
    return (anomalies.where((F.col("window_start") >= _instant(start)) & (F.col("window_start") <= _instant(end)))
            .orderBy(F.col("window_start").desc(), "symbol", "metric")
            .limit(int(limit))
            .select("window_start", "symbol", "metric", "value", "mean", "stddev", "zscore"))


def newest_candles(candles: DataFrame, limit: int = 5) -> DataFrame:
    """The newest candles over all symbols, a quick sign that candles are landing."""
    return (candles.orderBy(F.col("window_start").desc(), "symbol").limit(int(limit))
            .select("symbol", "window_start", "close", "vwap", "trade_count"))


def symbol_list(candles: DataFrame) -> DataFrame:
    """Distinct symbols with a candle, ascending by UTF-8 bytes."""
    return candles.select("symbol").distinct().orderBy("symbol")


def trailing_anomaly_count(anomalies: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Anomalies whose window started after ``as_of - hours`` (strict, no upper bound); always one row."""
    bound = _instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return anomalies.where(F.col("window_start") > bound).agg(F.count(F.lit(1)).alias("anomalies"))


def health_check(candles: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Candle and anomaly counts and ``healthy = candles > 0``, in one row.

    Both tables are counted in one job: each side contributes ones to its own
    column and a single global sum folds them.
    """
    both = (candles.select(F.lit(1).alias("c"), F.lit(0).alias("a"))
            .unionByName(anomalies.select(F.lit(0).alias("c"), F.lit(1).alias("a"))))
    totals = both.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("candles"),
                      F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("anomalies"))
    return totals.withColumn("healthy", F.col("candles") > 0)
