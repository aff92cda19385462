"""Delivery-latency and ingest-throughput reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.rows import keep_where
from candlewick.functions.times import iso_to_timestamp
from candlewick.operators.ranks import values_at

PERCENTILES = (("p50_ms", 0.50), ("p95_ms", 0.95), ("p99_ms", 0.99))


def receipt_latencies(receipts: DataFrame) -> DataFrame:
    """``(kind, latency_ms)`` per receipt; latency is null when there is no stamp.

    The stamp is the data's ``updated_at`` when present and non-empty, else
    its ``detected_at``; ISO text without a zone is UTC.  Latency is the
    receive time minus the stamp in milliseconds with microsecond precision
    (negative under clock skew).
    """
    parsed = receipts.select("kind", "received_at", J.parse_object(F.col("data"), ("updated_at", "detected_at")).alias("_data"))
    # The generator step keeps the parse from being copied into every expression that reads it.
    stamps = keep_where(parsed, F.lit(True), F.col("kind"), F.col("received_at"),
                        *[J.as_string(F.col("_data")[c]).alias(c) for c in ("updated_at", "detected_at")])
    stamp = iso_to_timestamp(F.coalesce(F.nullif("updated_at", F.lit("")), F.col("detected_at")))
    latency = (F.unix_micros(F.col("received_at")) - F.unix_micros(stamp)) / F.lit(1000.0)
    return stamps.select("kind", latency.alias("latency_ms"))


def _targets(counts: DataFrame) -> DataFrame:
    """Zero-based positions ``round(p x (n - 1))`` (halves to even) per kind."""
    rows = [F.struct(F.lit(name).alias("name"),
                     F.bround(F.lit(p) * (F.col("n") - 1)).cast("bigint").alias("pos"))
            for name, p in PERCENTILES]
    return (counts.where(F.col("n") > 0)
            .select("kind", F.explode(F.array(*rows)).alias("t"))
            .select("kind", "t.name", "t.pos"))


def latency_report(receipts: DataFrame) -> DataFrame:
    """Per kind: receipts, and nearest-rank p50/p95/p99 and max latency in ms (3 decimals).

    Receipts without a stamp count as frames but have no latency; the
    percentiles are null for a kind without latencies.  Exact at any scale:
    positions come from a global range-partitioned sort, never from one task
    per kind.  The latencies are kept by a checkpoint, as they are read twice.
    """
    lat = receipt_latencies(receipts).checkpoint()
    counts = lat.groupBy("kind").agg(F.count(F.lit(1)).alias("frames"),
                                     F.count("latency_ms").alias("n"),
                                     F.max("latency_ms").alias("max_ms"))
    picked = values_at(lat.where(F.col("latency_ms").isNotNull()), "kind", "latency_ms", _targets(counts))
    wide = picked.groupBy("kind").pivot("name", [n for n, _ in PERCENTILES]).agg(F.first("latency_ms"))
    out = counts.join(wide, on="kind", how="left")
    return out.select("kind", F.col("frames").cast("bigint").alias("frames"),
                      *[F.bround(F.col(n), 3).alias(n) for n, _ in PERCENTILES],
                      F.bround(F.col("max_ms"), 3).alias("max_ms"))


def latency_report_approx(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Like :func:`latency_report` with percentiles from a mergeable sketch.

    Each percentile is one of the kind's latencies whose rank lies within
    ``n / accuracy`` of the exact position; frames and max stay exact.  One
    aggregation with a map-side partial step, for very large receipt tables.
    """
    lat = receipt_latencies(receipts)
    probs = [p for _, p in PERCENTILES]
    agg = lat.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("frames"),
        F.percentile_approx("latency_ms", probs, accuracy).alias("_q"),
        F.max("latency_ms").alias("max_ms"))
    return agg.select("kind", "frames",
                      *[F.bround(F.col("_q")[i], 3).alias(n) for i, (n, _) in enumerate(PERCENTILES)],
                      F.bround("max_ms", 3).alias("max_ms"))


def throughput_report(commit_lines: DataFrame) -> DataFrame:
    """Ingest throughput of each lake table from its commit-log ``add`` actions.

    ``total_records`` sums ``numRecords`` from each add's stats (0 when
    missing or unreadable); ``add_actions`` counts adds with a non-zero
    modification time, whose smallest and largest give ``first_ms`` and
    ``last_ms``.  The span is in seconds; rates exist only when it is
    positive.  Suits append-only tables: removals are ignored.
    """
    add = J.parse_as(F.col("line"), "add: struct<modificationTime: bigint, stats: string>").add
    adds = commit_lines.select("table_path", add.alias("add")).where(F.col("add").isNotNull())
    records = F.coalesce(J.parse_as(F.col("add.stats"), "numRecords: bigint").numRecords, F.lit(0))
    mtime = F.col("add.modificationTime")
    timed = F.when(mtime.isNotNull() & (mtime != 0), mtime)
    agg = adds.groupBy("table_path").agg(
        F.sum(records).cast("bigint").alias("total_records"),
        F.count(timed).cast("bigint").alias("add_actions"),
        F.min(timed).alias("first_ms"),
        F.max(timed).alias("last_ms"))
    span = (F.col("last_ms") - F.col("first_ms")) / F.lit(1000.0)
    positive = span > 0
    return agg.select(
        "table_path", "total_records", "add_actions", "first_ms", "last_ms",
        F.bround(span, 3).alias("span_seconds"),
        F.when(positive, F.bround(F.col("total_records") / span, 1)).alias("records_per_sec"),
        F.when(positive, F.bround(F.col("add_actions") / span, 3)).alias("adds_per_sec"))
