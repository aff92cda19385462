"""Jobs over the stored candle and anomaly tables (rebuilt from their update logs).

Each takes a SparkSession and the folder holding the tables; query parameters
are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import candles as C
from candlewick.operators import history as H
from candlewick.operators import incidents as I
from candlewick.operators import markets as M
from candlewick.operators import serving as Q
from candlewick.operators import turnover as T
from candlewick.sources.stored import current_anomalies, current_candles
from candlewick.sources.tables import read_table

# Headline market and chart range used when a caller gives none.
DEFAULT_SYMBOL = "BTC-USD"
DEFAULT_FROM = "2025-03-03T06:00:00Z"
DEFAULT_TO = "2025-03-03T18:00:00Z"
DEFAULT_AS_OF = "2025-03-04T12:00:00Z"


def candle_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored candle's percent change from open to close and its direction."""
    return C.candle_change(current_candles(spark, data_dir)).select(
        "symbol", "window_start", "change_pct", "direction")


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols with a stored candle, ascending."""
    return Q.symbol_list(current_candles(spark, data_dir))


def trailing_anomaly_count(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored anomalies whose window started in the 24 hours before ``as_of``."""
    return Q.trailing_anomaly_count(current_anomalies(spark, data_dir), as_of)


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candle and anomaly counts and whether at least one candle exists."""
    return Q.health_check(current_candles(spark, data_dir), current_anomalies(spark, data_dir))


def latest_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the stored candle with the latest window start, ordered by symbol."""
    return Q.symbol_summary(current_candles(spark, data_dir))


def symbol_candles(spark: SparkSession, data_dir: str, symbol: str = "btc-usd", limit: int = 300) -> DataFrame:
    """The last ``limit`` stored candles of a symbol, oldest first."""
    return Q.symbol_candles(current_candles(spark, data_dir), symbol, limit)


def recent_anomalies(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The most recent stored anomalies over all symbols, newest first."""
    return Q.recent_anomalies(current_anomalies(spark, data_dir), limit)


def latest_close(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The symbol's close at the newest window of the whole candle table."""
    return Q.latest_close(current_candles(spark, data_dir), symbol)


def ohlc_series(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL,
                start=DEFAULT_FROM, end=DEFAULT_TO) -> DataFrame:
    """Open, high, low and close of a symbol per candle in a time range."""
    return Q.candle_series(current_candles(spark, data_dir), symbol, ["open", "high", "low", "close"], start, end)


def vwap_close_series(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL,
                      start=DEFAULT_FROM, end=DEFAULT_TO) -> DataFrame:
    """VWAP and close of a symbol per candle in a time range."""
    return Q.candle_series(current_candles(spark, data_dir), symbol, ["vwap", "close"], start, end)


def volume_split_series(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL,
                        start=DEFAULT_FROM, end=DEFAULT_TO) -> DataFrame:
    """Taker buy and sell volume of a symbol per candle in a time range."""
    return Q.candle_series(current_candles(spark, data_dir), symbol, ["buy_volume", "sell_volume"], start, end)


def anomalies_in_range(spark: SparkSession, data_dir: str, start="2025-03-03T00:00:00Z",
                       end="2025-03-04T00:00:00Z") -> DataFrame:
    """The newest 100 stored anomalies whose window starts in a time range."""
    return Q.anomalies_in_range(current_anomalies(spark, data_dir), start, end)


def newest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest stored candles over all symbols."""
    return Q.newest_candles(current_candles(spark, data_dir))


def rolling_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-hour ticker of its symbol at every stored candle."""
    return M.rolling_ticker(current_candles(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """How closely the hourly returns of each pair of symbols move together."""
    return M.return_correlations(M.hourly_returns(current_candles(spark, data_dir)), min_hours)


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored anomalies whose windows overlap, as single incidents with the price before and after each."""
    return I.anomaly_incidents(current_anomalies(spark, data_dir), current_candles(spark, data_dir))


def asset_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each asset is traded per day, in dollars, over all its stored markets."""
    return T.asset_turnover(current_candles(spark, data_dir))


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each stored candle with the time it was valid, so a backtest sees what was known then."""
    return H.candle_history(read_table(spark, data_dir, "candle_updates"))
