"""Daily turnover of assets in dollars, over markets quoted in any currency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Closes of a symbol within so many microseconds are put in order by one task.
STRETCH_MICROS = 86_400_000_000


def _finite(value: Column) -> Column:
    """NaN is larger than any number for Spark."""
    return F.abs(value) < float("inf")


def closes_as_of(asked: DataFrame, closes: DataFrame) -> DataFrame:
    """The latest close of each asked ``(symbol, at)`` at or before that time, however old; null if there is none.

    Times are ordered within stretches only.  A stretch takes the last close before it from a table with one row for
    each symbol and stretch.
    """
    moments = asked.select("symbol", "at", F.lit(None).cast("double").alias("close"), F.lit(True).alias("asked")).unionByName(
        closes.select("symbol", "at", "close", F.lit(False).alias("asked")))
    moments = (moments.groupBy("symbol", "at").agg(F.max("close").alias("close"), F.max("asked").alias("asked"))
               .withColumn("stretch", F.floor(F.unix_micros("at") / STRETCH_MICROS)))
    earlier = Window.partitionBy("symbol").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("symbol", "stretch").agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("at"))).alias("last"))
              .select("symbol", "stretch", F.last("last", ignorenulls=True).over(earlier).alias("before")))
    own = F.last("close", ignorenulls=True).over(Window.partitionBy("symbol", "stretch").orderBy("at"))
    return (moments.withColumn("own", own).join(before, ["symbol", "stretch"]).where("asked")
            .select("symbol", "at", F.coalesce("own", "before").alias("close")))


def dollar_rates(needed: DataFrame, candles: DataFrame, dollar: str = "USD", bridge: str = "BTC") -> DataFrame:
    """``(quote, at, rate)``: dollars for one unit of each needed ``(quote, at)``, by way of the ``bridge`` asset.

    The bridge's price in dollars is divided by its price in the quote currency.  Closes that are not finite and
    positive are passed over; the rate is null where one is missing.
    """
    in_dollars = f"{bridge}-{dollar}"
    needed = needed.distinct()
    symbol = F.concat(F.lit(f"{bridge}-"), F.col("quote"))
    asked = needed.select(F.explode(F.array(F.lit(in_dollars), symbol)).alias("symbol"), "at").distinct()
    closes = candles.where(F.startswith("symbol", F.lit(f"{bridge}-")) & (F.col("close") > 0) & _finite(F.col("close")))
    known = closes_as_of(asked, closes.select("symbol", F.col("window_start").alias("at"), "close"))
    of_bridge = known.where(F.col("symbol") == in_dollars).select("at", F.col("close").alias("bridge_dollars"))
    of_quote = known.select(F.col("symbol").alias("via"), "at", F.col("close").alias("bridge_quote"))
    rate = F.when(F.col("quote") == bridge, F.col("bridge_dollars")).otherwise(F.col("bridge_dollars") / F.col("bridge_quote"))
    return (needed.withColumn("via", symbol).join(of_bridge, "at", "left").join(of_quote, ["via", "at"], "left")
            .select("quote", "at", rate.alias("rate")))


def asset_turnover(candles: DataFrame, dollar: str = "USD", bridge: str = "BTC") -> DataFrame:
    """Per UTC day and asset: its markets, turnover in dollars, candles without a rate, and share of the day's total.

    Symbols read ASSET-QUOTE; others are left out.  A candle's turnover is its volume at its VWAP.
    """
    markets = candles.where(F.col("symbol").rlike(r"\A[^-]+-[^-]+\z")).select(
        F.split_part("symbol", F.lit("-"), F.lit(1)).alias("asset"), F.split_part("symbol", F.lit("-"), F.lit(2)).alias("quote"),
        F.col("window_start").alias("at"), (F.col("vwap") * F.col("volume")).alias("traded"))
    in_dollars = F.col("quote") == dollar
    others = markets.where(~in_dollars)
    rated = others.join(dollar_rates(others.select("quote", "at"), candles, dollar, bridge), ["quote", "at"])
    turnover = [markets.where(in_dollars).withColumn("rate", F.lit(1.0)), rated]
    value = F.col("traded") * F.col("rate")
    # Days are those of UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("at") / 86_400_000_000).cast("int"))
    daily = (reduce(DataFrame.unionByName, turnover)
             .select(day.alias("trade_date"), "asset", "quote", F.when(_finite(value), value).alias("value"))
             .groupBy("trade_date", "asset", "quote")
             .agg(F.sum("value").alias("value"), F.count_if(F.col("value").isNull()).alias("unconverted"))
             .groupBy("trade_date", "asset")
             .agg(F.count("*").alias("markets"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("turnover_usd"),
                  F.sum("unconverted").alias("unconverted")))
    total = F.sum("turnover_usd").over(Window.partitionBy("trade_date"))
    return daily.select("trade_date", "asset", "markets", "turnover_usd", "unconverted", F.try_divide("turnover_usd", total).alias("share"))
