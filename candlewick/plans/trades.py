"""Batch jobs over a table of transport records (a captured trade topic).

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected.  The backfills and the rejects are
written as a table first, to the new folder ``table_path`` or one under the
shared checkpoint folder, and returned as read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import DEFAULTS
from candlewick.operators import anomalies as A
from candlewick.operators import candles as C
from candlewick.operators import contract as K
from candlewick.operators import decode as D
from candlewick.operators import lateness as L
from candlewick.operators import markets as M
from candlewick.operators.dedup import dedup_earliest
from candlewick.operators.recovery import mend_records, recovered_trades
from candlewick.session import new_run_dir
from candlewick.sources.transport import read_records


def _stored(rows: DataFrame, name: str, table_path: str | None) -> DataFrame:
    """Write rows to a folder that does not exist yet and read them back."""
    path = table_path or new_run_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded into the trade struct, with topic, partition, offset and broker time."""
    return D.decode_records(read_records(spark, data_dir))


def valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades with an id, a symbol, a positive price and a non-negative quantity."""
    return D.valid_trades(decoded_records(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of records without a decodable trade or a trade id (the dead letters)."""
    return D.malformed_records(decoded_records(spark, data_dir))


def contract_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that fully meet the trade contract, as trades with an event time."""
    return K.contract_trades(read_records(spark, data_dir))


def trade_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Send the records that the trade contract refuses to the dead letters, each with the first reason that applies."""
    return _stored(K.contract_rejects(read_records(spark, data_dir)), "dead-letters", table_path)


def deduplicated_trades(spark: SparkSession, data_dir: str,
                        keys: Sequence[str] = ("trade_id",)) -> DataFrame:
    """One accepted trade per key, the earliest received (lowest ingest_ts, partition, offset)."""
    return dedup_earliest(contract_trades(spark, data_dir), keys=keys)


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute candles over every accepted record, repeats included (the raw view)."""
    return C.build_candles(contract_trades(spark, data_dir), "1 minute",
                           order_by=("event_time", "trade_id", "partition", "offset"))


def unique_candles(spark: SparkSession, data_dir: str, window: str = DEFAULTS.candle_window,
                   slide: str = DEFAULTS.candle_slide) -> DataFrame:
    """Candles from deduplicated trades."""
    return C.build_candles(deduplicated_trades(spark, data_dir), window, slide)


def candle_backfill(spark: SparkSession, data_dir: str, window: str = DEFAULTS.candle_window,
                    slide: str = DEFAULTS.candle_slide, table_path: str | None = None) -> DataFrame:
    """Rebuild the candle table, one row per symbol and window start, from deduplicated trades."""
    return _stored(unique_candles(spark, data_dir, window, slide), "candle-backfill", table_path)


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-hour candles from deduplicated trades."""
    return unique_candles(spark, data_dir, "1 hour", "1 hour")


def sliding_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute candles sliding by 1 minute from deduplicated trades."""
    return unique_candles(spark, data_dir, "5 minutes", "1 minute")


def scored_windows(spark: SparkSession, data_dir: str, window: str = DEFAULTS.anomaly_window,
                   slide: str = DEFAULTS.anomaly_slide,
                   zscore_threshold: float = DEFAULTS.zscore_threshold,
                   min_trades: int = DEFAULTS.min_trades) -> DataFrame:
    """Every scored window of deduplicated trades, with its flag."""
    return A.score_windows(deduplicated_trades(spark, data_dir), window, slide,
                           zscore_threshold, min_trades)


def anomaly_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None, **scoring) -> DataFrame:
    """Rebuild the table of scored windows, one row per symbol, window start and metric.

    ``scoring`` takes the window, slide and thresholds of :func:`scored_windows`.
    """
    return _stored(scored_windows(spark, data_dir, **scoring), "anomaly-backfill", table_path)


def notional_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged windows only: largest notional at least three sample deviations above the mean."""
    return A.flagged_only(scored_windows(spark, data_dir))


def anomaly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outsized trades behind the flagged anomaly windows, one row per trade."""
    unique = _stored(deduplicated_trades(spark, data_dir), "unique-trades", None)
    windows = A.score_windows(unique, DEFAULTS.anomaly_window, DEFAULTS.anomaly_slide, DEFAULTS.zscore_threshold, DEFAULTS.min_trades)
    return A.outsized_trades(unique, windows, DEFAULTS.anomaly_slide)


def rejected_trade_recovery(spark: SparkSession, data_dir: str, topics_path: str | None = None) -> DataFrame:
    """Mend refused trade records, publish those that are then right, and return them.

    The recovered trades, keyed by symbol, and the records still refused, with their reason, are written as records
    of the trade topic and of the dead-letter topic below ``topics_path``.
    """
    from candlewick.operators.publish import encode_trades
    mended = _stored(mend_records(read_records(spark, data_dir)), "mended-records", None)
    recovered = recovered_trades(mended)
    published = encode_trades(recovered).withColumn("topic", F.lit(DEFAULTS.trade_topic))
    refused = mended.where("still IS NOT NULL").select(F.lit(None).cast("string").alias("key"), F.to_json(F.struct("partition", "offset", "value", "reason")).alias("value"),
                                                       F.lit(DEFAULTS.dead_letter_topic).alias("topic"))
    (published.unionByName(refused).write.mode("errorifexists").partitionBy("topic")
     .parquet(topics_path or new_run_dir(spark, "recovered-topics")))
    return recovered


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector with 5-hour windows sliding by 1 hour, for sparse symbols."""
    return scored_windows(spark, data_dir, "5 hours", "1 hour")


def records_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest 1-minute candle with its change and direction."""
    from candlewick.operators.serving import latest_per_symbol
    summary = latest_per_symbol(unique_candles(spark, data_dir))
    return C.candle_change(summary)


def republish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated accepted trades encoded as transport records for a clean trade topic."""
    from candlewick.operators.publish import encode_trades
    return encode_trades(deduplicated_trades(spark, data_dir))


# The streaming watermark delay, in milliseconds.
WATERMARK_DELAY_MS = 15_000


def arrived_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trade records with their broker append time, for arrival-order reports."""
    return K.accepted(K.check_records(read_records(spark, data_dir)), extra=("timestamp",))


def late_trades(spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Accepted trade records that arrived more than the watermark delay behind the newest
    event time received before them: the most a streaming watermark can drop."""
    return L.late_trades(L.arrival_lateness(arrived_trades(spark, data_dir), delay_ms=delay_ms))


def late_trade_report(spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS,
                      bucket: str = "1 hour") -> DataFrame:
    """Per symbol and event hour: trades, trades arriving behind the watermark, their share and
    the worst lag, so late-data loss in the live candles is visible rather than silent."""
    from candlewick.functions.rows import keep_where
    # Only the six columns the report needs are built per accepted record.
    t = F.col("trade")
    checked = K.check_records(read_records(spark, data_dir))
    narrow = keep_where(checked, F.col("reason").isNull(),
                        F.upper(t.symbol).alias("symbol"), F.timestamp_millis(t.trade_ts).alias("event_time"),
                        t.trade_ts.alias("trade_ts"), *[F.col(c).alias(c) for c in L.ARRIVAL_ORDER])
    return L.lateness_report(L.arrival_lateness(narrow, delay_ms=delay_ms), bucket)


def symbol_summary_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest 1-minute candle on each exchange, ordered by symbol then exchange.

    The serving summary blends every venue trading a symbol into one candle;
    this view keeps them apart to show where prices diverge.  Trades are
    deduplicated first, as for the candle table; exchange names are trimmed
    and lower-cased so one venue spelled two ways stays one row.
    """
    from candlewick.operators.serving import latest_per_symbol
    from candlewick.schemas import SUMMARY_COLUMNS
    unique = deduplicated_trades(spark, data_dir).withColumn("exchange", F.lower(F.trim("exchange")))
    candles = C.build_candles(unique, DEFAULTS.candle_window, DEFAULTS.candle_slide, by=("symbol", "exchange"))
    columns = ("symbol", "exchange", *SUMMARY_COLUMNS[1:])
    return latest_per_symbol(candles, columns, keys=("symbol", "exchange")).orderBy("symbol", "exchange")


def venue_price_spread(spark: SparkSession, data_dir: str, window: str = "1 minute") -> DataFrame:
    """Gaps between the venues' prices for the same symbol in the same minute, from deduplicated trades."""
    return M.venue_price_spread(deduplicated_trades(spark, data_dir), window)


def trade_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reject reason: refused records and the first and last broker time one was seen.

    The dead-letter output holds the refused records themselves; this is the
    report a data team watches, so that a new kind of bad input, or a burst of
    a known one, shows up at once.  Ordered by record count, largest first.
    """
    from candlewick.functions.rows import keep_where
    checked = K.check_records(read_records(spark, data_dir))
    refused = keep_where(checked, F.col("reason").isNotNull(), F.col("reason"), F.col("timestamp"))
    return (refused.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .orderBy(F.col("records").desc(), "reason"))
