"""Late arrivals: trades that reach the engine behind the event-time watermark.

A streaming query drops a trade whose event time lies more than the
watermark delay behind the newest event time it has already seen.  These
operators measure that over a captured topic, record by record in arrival
order (broker append time, then partition and offset).  It is the tightest
form of the rule: a stream whose triggers each take many records compares
against the newest event time of earlier triggers only, so it drops a subset
of the trades marked late here.

The newest earlier event time is a running maximum over one global order.  A
single ordered window would put the whole table in one task.  Instead rows
are range-partitioned by arrival, which samples the keys and balances the
partitions however bursty arrivals are; each partition takes its own running
maximum in one vectorized pass, and the maxima of all earlier partitions
(one row per partition) are folded in.  The partitioned rows are cut from their lineage with a
reliable checkpoint so every use sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def arrival_lateness(trades: DataFrame, arrival: Sequence[str] = ARRIVAL_ORDER,
                     event_ms: str = "trade_ts", delay_ms: int = 15_000) -> DataFrame:
    """Each trade with how far it arrived behind the newest event time seen before it.

    Adds ``newest_before_ms`` (the largest ``event_ms`` among trades that
    arrived strictly earlier; null for the first arrival), ``behind_ms``
    (that maximum minus the trade's own event time, null when nothing
    arrived earlier) and ``late`` (``behind_ms > delay_ms``, the watermark's
    strict test; false when nothing arrived earlier).

    Rows with equal arrival keys are copies of one record; one copy may count
    the other as earlier, which can lift a negative ``behind_ms`` to 0 but never
    changes ``late``.
    """
    arrival = list(arrival)
    ranged = (trades.repartitionByRange(*arrival)
              .sortWithinPartitions(*arrival)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)

    # One row per range partition: its largest event time, then the largest of all earlier partitions.
    per_part = ranged.groupBy("_pid").agg(F.max(event_ms).alias("_part_max"))
    earlier_parts = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before_part = per_part.select("_pid", F.max("_part_max").over(earlier_parts).alias("_before_part"))

    # Within a partition the rows already lie in arrival order, so the running maximum is one
    # vectorized pass per partition; a window function would shuffle and sort the table again.
    local = ranged.mapInPandas(_earlier_maximum(event_ms),
                               T.StructType([*ranged.schema.fields, T.StructField("_before_row", T.LongType())]))
    # The prefix table has exactly one row per partition of ``ranged``, so its size is bounded by
    # the partition count, never by the data.
    joined = local.join(F.broadcast(before_part), on="_pid", how="left")
    newest = F.greatest(F.col("_before_part"), F.col("_before_row"))
    behind = newest - F.col(event_ms)
    return (joined
            .withColumn("newest_before_ms", newest)
            .withColumn("behind_ms", behind)
            .withColumn("late", F.coalesce(behind > F.lit(int(delay_ms)), F.lit(False)))
            .drop("_pid", "_before_part", "_before_row"))


def _earlier_maximum(event_ms: str):
    """Per partition, in row order: the largest ``event_ms`` of the rows before each row.

    Values are carried as doubles, exact for any epoch-millisecond time
    (below 2**53); nulls are skipped, and a row with nothing before it gets null.
    """
    import numpy as np
    import pandas as pd

    def run(chunks):
        top = np.nan  # largest value in earlier chunks of this partition
        for chunk in chunks:
            if not len(chunk):
                continue
            values = chunk[event_ms].to_numpy(dtype="float64", na_value=np.nan)
            running = np.fmax.accumulate(values)
            before = np.fmax(np.concatenate(([np.nan], running[:-1])), top)
            top = np.fmax(top, running[-1])
            yield chunk.assign(_before_row=pd.array(before, dtype="Float64").astype("Int64"))

    return run


def late_trades(lateness: DataFrame) -> DataFrame:
    """The trades a watermark would drop, with how far behind they arrived."""
    return lateness.where(F.col("late")).drop("late")


def lateness_report(lateness: DataFrame, bucket: str = "1 hour", event_time: str = "event_time") -> DataFrame:
    """Per symbol and event-time bucket: trades, late trades, their share and the worst lag.

    ``max_behind_sec`` is the largest ``behind_ms`` of a late trade in the
    bucket, in seconds (null when none is late).  Every bucket with a trade
    has a row, so a bucket without late data reads as zero, not as missing.
    """
    w = F.window(event_time, bucket)
    late = F.col("late")
    agg = (lateness.groupBy("symbol", w.alias("w"))
           .agg(F.count(F.lit(1)).alias("trades"),
                F.sum(late.cast("long")).alias("late_trades"),
                F.max(F.when(late, F.col("behind_ms"))).alias("_max_behind_ms")))
    return (agg.select(
                "symbol",
                F.col("w.start").alias("bucket_start"),
                F.col("w.end").alias("bucket_end"),
                "trades", "late_trades",
                (F.col("late_trades") / F.col("trades")).alias("late_share"),
                (F.col("_max_behind_ms") / F.lit(1000.0)).alias("max_behind_sec"))
            .orderBy("symbol", "bucket_start"))
