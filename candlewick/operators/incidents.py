"""Incidents: runs of overlapping anomaly windows, with the price before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000

# Windows of a symbol that start on the same day are put in order by one task.
STRETCH_MICROS = 24 * HOUR_MICROS


def _largest_so_far(rows: DataFrame, value: Column, name: str, with_own: bool) -> DataFrame:
    """Adds the symbol's largest ``value`` over rows with an earlier ``start``, and the row's own if ``with_own``.

    Rows are ordered within their stretch of time only.  A stretch takes the largest value before it from a table with
    one row for each symbol and stretch, so a symbol with most of the rows is spread over many tasks.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy("symbol").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("symbol", "stretch").agg(F.max("_value").alias("_top"))
              .select(F.col("symbol").alias("_symbol"), F.col("stretch").alias("_stretch"), F.max("_top").over(earlier).alias("_before")))
    within = Window.partitionBy("symbol", "stretch").orderBy("start").rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    joined = rows.withColumn("_within", F.max("_value").over(within)).join(
        before, F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("stretch") == F.col("_stretch")))
    return joined.withColumn(name, F.greatest("_within", "_before")).drop("_value", "_within", "_before", "_symbol", "_stretch")


def merge_windows(anomalies: DataFrame) -> DataFrame:
    """Incidents of each symbol: anomaly windows that overlap or touch, whatever their metric.

    Returns ``symbol``, ``started`` and ``ended`` (microseconds), ``anomalies``, ``max_zscore`` and ``detected_at``.
    """
    start = F.unix_micros("window_start")
    windows = anomalies.groupBy("symbol", start.alias("start")).agg(
        F.max(F.unix_micros("window_end")).alias("end"), F.count("*").alias("anomalies"),
        F.max("zscore").alias("max_zscore"), F.min("detected_at").alias("detected_at"),
    ).withColumn("stretch", F.floor(F.col("start") / STRETCH_MICROS))
    reached = _largest_so_far(windows, F.col("end"), "reached", with_own=False)
    opens = F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), F.col("start"))
    return _largest_so_far(reached, opens, "started", with_own=True).groupBy("symbol", "started").agg(
        F.max("end").alias("ended"), F.sum("anomalies").alias("anomalies"),
        F.max("max_zscore").alias("max_zscore"), F.min("detected_at").alias("detected_at"))


def _closes_within(incidents: DataFrame, candles: DataFrame, first: Column, at: str, name: str) -> DataFrame:
    """Close of the symbol's latest candle whose ``at`` lies in the hour from ``first``, met by whole hours."""
    hour = F.floor(first / HOUR_MICROS)
    asked = incidents.select("symbol", "started", first.alias("first"), F.explode(F.array(hour, hour + 1)).alias("hour"))
    moment = F.unix_micros(at)
    known = candles.select("symbol", F.floor(moment / HOUR_MICROS).alias("hour"), moment.alias("moment"), "window_start", "close")
    return (asked.join(known, ["symbol", "hour"])
            .where((F.col("moment") >= F.col("first")) & (F.col("moment") < F.col("first") + HOUR_MICROS))
            .groupBy("symbol", "started").agg(F.max_by("close", "window_start").alias(name)))


def anomaly_incidents(anomalies: DataFrame, candles: DataFrame) -> DataFrame:
    """Incidents with the last close in the hour up to each, the last close in the hour after it, and the move between.

    A close is null where that hour has no candle; the move is null without both closes or from a price of 0.
    """
    incidents = merge_windows(anomalies)
    before = _closes_within(incidents, candles, F.col("started") - HOUR_MICROS + 1, "window_end", "price_before")
    after = _closes_within(incidents, candles, F.col("ended"), "window_start", "price_after")
    move = F.try_divide(F.col("price_after") - F.col("price_before"), F.col("price_before")) * 100
    return (incidents.join(before, ["symbol", "started"], "left").join(after, ["symbol", "started"], "left")
            .select("symbol", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
                    "anomalies", "max_zscore", "detected_at", "price_before", "price_after", move.alias("move_pct")))
