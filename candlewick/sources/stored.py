"""The stored candle and anomaly tables, rebuilt from their micro-batch update logs.

A micro-batch log holds every version a streaming aggregate emitted: one row
per key and batch, with replayed batches repeating their rows exactly.  The
stored table is the newest version of each key.  The newest version is chosen
with ``max_by`` on the batch id for every column, an aggregate with fixed-width
buffers: Spark runs it as a hash aggregate with a map-side partial step, so a
key updated in thousands of batches shuffles one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import DEFAULTS
from candlewick.schemas import ANOMALY_COLUMNS, ANOMALY_KEY, CANDLE_COLUMNS, CANDLE_KEY
from candlewick.sources.tables import read_table


def latest_versions(updates: DataFrame, keys, columns, version: str = "batch_id") -> DataFrame:
    """Per key, every other column taken from the row with the highest version."""
    values = [c for c in columns if c not in keys]
    return (updates.groupBy(*keys)
            .agg(*[F.max_by(c, version).alias(c) for c in values])
            .select(*columns))


def current_candles_from(updates: DataFrame) -> DataFrame:
    """The stored candle table from a candle update log."""
    return latest_versions(updates, CANDLE_KEY, CANDLE_COLUMNS)


def current_anomalies_from(updates: DataFrame, zscore_threshold: float = DEFAULTS.zscore_threshold,
                           with_updated_at: bool = False) -> DataFrame:
    """The stored anomaly table from an anomaly update log.

    Only flagged rows (``zscore >= threshold``) were ever written, and nothing
    is deleted: a key keeps its newest flagged values even after a later batch
    scores it lower.  ``detected_at`` is the batch time of its first flagged
    batch; ``updated_at`` that of its last.
    """
    values = [c for c in ANOMALY_COLUMNS if c not in ANOMALY_KEY]
    aggs = [F.max_by(c, "batch_id").alias(c) for c in values]
    aggs.append(F.min_by("batch_time", "batch_id").alias("detected_at"))
    if with_updated_at:
        aggs.append(F.max_by("batch_time", "batch_id").alias("updated_at"))
    out = updates.where(F.col("zscore") >= zscore_threshold).groupBy(*ANOMALY_KEY).agg(*aggs)
    cols = [*ANOMALY_COLUMNS, "detected_at"] + (["updated_at"] if with_updated_at else [])
    return out.select(*cols)


def current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored candle table: the newest emitted version of every candle key."""
    return current_candles_from(read_table(spark, data_dir, "candle_updates"))


def current_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored anomaly table: every window ever flagged, newest flagged values, first detection time."""
    return current_anomalies_from(read_table(spark, data_dir, "anomaly_updates"))
