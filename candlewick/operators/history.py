"""The candle table as it stood at any earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schemas import CANDLE_COLUMNS, CANDLE_KEY

# Versions of one candle with batch ids this close are put in order by one task.
STRETCH_BATCHES = 4096


def candle_history(updates: DataFrame) -> DataFrame:
    """Every version of each candle that the table ever showed, with the time it was shown: [valid_from, valid_to).

    A version shows from its batch's time until a batch with a higher id is written; ``valid_to`` is null for the
    current one.  Batch times need not rise with batch ids: a version that was outdated when it was written never showed
    and is left out.  Rows repeated by a replayed batch count once.
    """
    versions = (updates.select(*CANDLE_COLUMNS, "batch_id", F.col("batch_time").alias("valid_from"))
                .dropDuplicates([*CANDLE_KEY, "batch_id"])
                .withColumn("stretch", F.floor(F.col("batch_id") / STRETCH_BATCHES)))
    later = (Window.partitionBy(*CANDLE_KEY, "stretch").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing))
    later_stretches = Window.partitionBy(*CANDLE_KEY).orderBy("stretch").rowsBetween(1, Window.unboundedFollowing)
    after = (versions.groupBy(*CANDLE_KEY, "stretch").agg(F.min("valid_from").alias("first"))
             .select(*CANDLE_KEY, "stretch", F.min("first").over(later_stretches).alias("after")))
    return (versions.withColumn("within", F.min("valid_from").over(later)).join(after, [*CANDLE_KEY, "stretch"])
            .withColumn("valid_to", F.least("within", "after"))
            .where("valid_to IS NULL OR valid_to > valid_from")
            .select(*CANDLE_COLUMNS, "batch_id", "valid_from", "valid_to"))


def candles_known_at(history: DataFrame, moment) -> DataFrame:
    """The candle table as it stood at ``moment`` (a time, or text that Spark reads as one)."""
    at = F.lit(moment).cast("timestamp")
    shown = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(shown).select(*CANDLE_COLUMNS)
