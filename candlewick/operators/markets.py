"""Market measures over stored candles: rolling 24-hour tickers and correlations of returns; and price gaps between venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.venues import venue_key

DAY_MICROS = 86_400_000_000


def rolling_ticker(candles: DataFrame, span_micros: int = DAY_MICROS) -> DataFrame:
    """Each candle with its symbol's ticker at that moment: last price, open, change, range, volume and VWAP.

    The ticker covers the candles of the symbol that start within ``span_micros`` up to and including this one.
    Stretches of one span are worked on side by side, each with a copy of the candles of the stretch before it, so
    a symbol with most of the candles is spread over many tasks.
    """
    start = F.unix_micros("window_start")
    own = F.floor(start / span_micros)
    copies = candles.select(
        "symbol", "window_start", "open", "high", "low", "close", "volume", "vwap", "trade_count",
        start.alias("_at"), own.alias("_own"), F.explode(F.array(own, own + 1)).alias("_stretch"))
    covered = (Window.partitionBy("symbol", "_stretch").orderBy("_at")
               .rangeBetween(-(span_micros - 1), Window.currentRow))
    volume = F.sum("volume").over(covered)
    tickers = copies.select(
        "symbol", "window_start", "_own", "_stretch",
        F.col("close").alias("last"),
        F.first("open").over(covered).alias("open_24h"),
        F.max("high").over(covered).alias("high_24h"),
        F.min("low").over(covered).alias("low_24h"),
        volume.alias("volume_24h"),
        F.sum(F.col("vwap") * F.col("volume")).over(covered).alias("_traded"),
        F.sum("trade_count").over(covered).alias("trades_24h"),
    ).where("_own = _stretch")
    change = F.when(F.col("open_24h") == 0, 0.0).otherwise((F.col("last") - F.col("open_24h")) / F.nullif("open_24h", F.lit(0.0)) * 100)
    vwap = F.when(F.col("volume_24h") == 0, F.col("last")).otherwise(F.col("_traded") / F.nullif("volume_24h", F.lit(0.0)))
    return tickers.select("symbol", "window_start", "last", "open_24h", change.alias("change_pct"), "high_24h", "low_24h",
                          "volume_24h", vwap.alias("vwap_24h"), "trades_24h")


def hourly_returns(candles: DataFrame) -> DataFrame:
    """``(symbol, hour, log_return)``: logarithm of an hour's last close over that of the hour just before.

    There is none where either hour has no candle or a close that is not finite and positive.
    """
    hour = F.floor(F.unix_micros("window_start") / 3_600_000_000)
    closes = candles.groupBy("symbol", hour.alias("hour")).agg(F.max_by("close", "window_start").alias("close"))
    closes = closes.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    before = closes.select("symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("before"))
    return closes.join(before, ["symbol", "hour"]).select("symbol", "hour", F.log(F.col("close") / F.col("before")).alias("log_return"))


def return_correlations(returns: DataFrame, min_hours: int = 3) -> DataFrame:
    """Correlation of two symbols' returns over their common hours, for all pairs with ``min_hours`` of them.

    Pairs meet hour by hour and are summed up before they are shuffled: the sums of a pair are mergeable, so no task
    holds a pair's history.  The correlation is null where the returns of either symbol are constant (to 1e-12).
    """
    a = returns.select("hour", F.col("symbol").alias("symbol_a"), F.col("log_return").alias("a"))
    b = returns.select("hour", F.col("symbol").alias("symbol_b"), F.col("log_return").alias("b"))
    pairs = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"), F.covar_pop("a", "b").alias("together"),
        F.stddev_pop("a").alias("alone_a"), F.stddev_pop("b").alias("alone_b"),
        *[(F.max(c) - F.min(c)).alias(f"range_{c}") for c in ("a", "b")])
    varies = (F.col("range_a") > 1e-12) & (F.col("range_b") > 1e-12)
    # Spark's ``corr`` fails where a symbol's returns are constant.
    correlation = F.try_divide(F.col("together"), F.col("alone_a") * F.col("alone_b"))
    return pairs.where(F.col("hours") >= min_hours).select(
        "symbol_a", "symbol_b", "hours", F.when(varies, correlation).alias("correlation"))


def venue_price_spread(trades: DataFrame, window: str = "1 minute") -> DataFrame:
    """How far the venues' volume-weighted prices of a symbol lie apart in each window that at least two of them priced.

    Prices within 1e-9 of each other (relative) count as equal; of several venues with the same price the
    alphabetically first is named.  Trades are summed up by venue before they are shuffled.
    """
    prices = (trades.groupBy("symbol", F.window("event_time", window).start.alias("window_start"), venue_key(F.col("exchange")).alias("venue"))
              .agg(F.try_divide(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("price"))
              .where("price IS NOT NULL"))
    together = Window.partitionBy("symbol", "window_start")
    high, low, same = F.col("high_price"), F.col("low_price"), 1e-9
    spreads = (prices.withColumn("high_price", F.max("price").over(together)).withColumn("low_price", F.min("price").over(together))
               .groupBy("symbol", "window_start", "high_price", "low_price")
               .agg(F.count("*").alias("venues"),
                    F.min(F.when(high - F.col("price") <= same * high, F.col("venue"))).alias("high_venue"),
                    F.min(F.when(F.col("price") - low <= same * low, F.col("venue"))).alias("low_venue")))
    spread = F.when(high - low <= same * low, 0.0).otherwise(F.try_divide(high - low, low) * 10_000)
    return spreads.where("venues >= 2").select(
        "symbol", "window_start", "venues", "high_venue", "high_price", "low_venue", "low_price", spread.alias("spread_bps"))
