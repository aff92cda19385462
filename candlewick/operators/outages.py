"""Silences of the venues' feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.venues import venue_key

# Cells whose neighbours are found in one task.
STRETCH_CELLS = 4096


def venue_outages(frames: DataFrame, min_silence_seconds: float = 40.0) -> DataFrame:
    """Times in which a venue sent no frame for more than ``min_silence_seconds``.

    Any frame of a venue counts, readable or not.  Time is cut into cells no longer than the shortest silence, so a
    silence can't lie within one: only the first and last frame of a cell matter, and they are found before anything
    is shuffled.  Cells meet their neighbours within stretches of time, and a stretch's first cell takes the end of
    the stretch before it, so few venues still make many tasks.
    """
    micros = int(min_silence_seconds * 1_000_000)
    at = F.unix_micros("received_at")
    cells = (frames.where("venue IS NOT NULL")
             .groupBy(venue_key(F.col("venue")).alias("venue"), F.floor(at / max(micros, 1)).alias("cell"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"))
             .withColumn("stretch", F.floor(F.col("cell") / STRETCH_CELLS)))
    ends = cells.groupBy("venue", "stretch").agg(F.max("last").alias("end"))
    before = ends.select("venue", "stretch", F.lag("end").over(Window.partitionBy("venue").orderBy("stretch")).alias("end_before"))
    own = F.lag("last").over(Window.partitionBy("venue", "stretch").orderBy("cell"))
    gaps = cells.withColumn("own_before", own).join(before, ["venue", "stretch"]).select(
        "venue", F.coalesce("own_before", "end_before").alias("seen"), F.col("first").alias("resumed"))
    minute = 60_000_000
    dead = F.floor(F.col("resumed") / minute) - F.floor(F.col("seen") / minute) - 1
    return gaps.where(F.col("resumed") - F.col("seen") > micros).select(
        "venue",
        F.timestamp_micros("seen").alias("last_seen"),
        F.timestamp_micros("resumed").alias("resumed_at"),
        ((F.col("resumed") - F.col("seen")) / 1e6).alias("silent_seconds"),
        F.greatest(dead, F.lit(0)).alias("dead_minutes"),
    )
