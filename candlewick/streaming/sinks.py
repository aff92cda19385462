"""Micro-batch sinks: idempotent by batch id, so a replayed batch writes nothing new.

Each sink is a ``foreachBatch`` callback.  A trigger holds few rows, so its time goes by the number of jobs.  A
stateful plan runs once, in the job that writes its rows to the lake; what else is needed of them is read from there.
A batch that is split into two outputs is persisted meanwhile.
"""

from __future__ import annotations

import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.config import DEFAULTS
from candlewick.operators import changes as CH
from candlewick.operators import decode as D
from candlewick.schemas import ANOMALY_COLUMNS, ANOMALY_KEY, CANDLE_COLUMNS
from candlewick.sources.stored import latest_versions
from candlewick.streaming import database, lake


# What a late-trade sink keeps of each trigger.
SEEN = T.StructType([T.StructField("newest_ms", T.LongType())])


class _Persisted:
    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist()

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


@contextmanager
def _packed_reads(spark: SparkSession):
    """Read small files together in one task instead of one for each core; large ones are still split by size.

    A sink has the settings of its query to itself.  The query's own source is read outside, by several tasks.
    """
    setting = "spark.sql.files.minPartitionNum"
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous)


@dataclass
class RawTradeSink:
    """Splits decoded records: valid trades to the raw table, malformed text to dead letters.

    The input batch has the decoded columns of
    :func:`candlewick.operators.decode.decode_records`.  Nothing is
    deduplicated; an empty side writes nothing.
    """

    raw_path: str
    dead_letter_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _Persisted(batch) as b:
            lake.write_batch(D.valid_trades(b), self.raw_path, batch_id)
            lake.write_batch(D.malformed_records(b), self.dead_letter_path, batch_id)


@dataclass
class CandleSink:
    """Upserts each batch of changed candles into the lake table and emits change events.

    ``batch_time`` stamps ``updated_at`` in the change events; optional JDBC
    settings upsert into a database serving table as well.
    """

    table_path: str
    changes_path: str | None = None
    jdbc: dict | None = None
    clock: object = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        micros = batch_write_time(spark, self.table_path, batch_id, self.clock)
        stamped = batch.select(*CANDLE_COLUMNS, F.timestamp_micros(F.lit(micros)).alias("updated_at"))
        lake.write_batch(stamped, self.table_path, batch_id)
        if not self.changes_path and not self.jdbc:
            return
        written = lake.read_batch(spark, self.table_path, batch_id, stamped.schema)
        if written is not None:
            with _packed_reads(spark):
                self._pass_on(written, batch_id, micros)

    def _pass_on(self, written: DataFrame, batch_id: int, micros: int) -> None:
        """Emit the change events of stored candles and upsert them into the database."""
        if self.changes_path:
            rows = written.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
                "batch_time", F.col("updated_at"))
            lake.write_batch(CH.candle_events(rows, replayed_copies=False).drop("batch_id", "event"),
                             self.changes_path + "/event=candle", batch_id)
        if self.jdbc:
            database.upsert_batch(written.drop("updated_at"), write_time=F.timestamp_micros(F.lit(micros)),
                                  keys=("symbol", "window_start"), **self.jdbc)


@dataclass
class AnomalySink:
    """Stores every scored window, upserts flagged ones, and emits change events for them.

    ``detected_at`` of a flagged key is fixed at the batch that first flags it:
    earlier detections are read back from the anomaly table.  The sink remembers which window starts each of the
    table's parts holds, and reads that from the table once when it starts.
    """

    scored_path: str
    table_path: str
    changes_path: str | None = None
    jdbc: dict | None = None
    zscore_threshold: float = DEFAULTS.zscore_threshold
    clock: object = None
    _ranges: dict | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = batch.select(*ANOMALY_COLUMNS, "flagged")
        # The job that writes the scores also finds the range of flagged windows.
        seen, start = Observation(), F.when(F.col("flagged"), F.unix_micros("window_start"))
        lake.write_batch(scored.observe(seen, F.min(start).alias("first"), F.max(start).alias("last")), self.scored_path, batch_id)
        first, last = seen.get.get("first"), seen.get.get("last")
        if first is not None:
            with _packed_reads(spark):
                self._store_flagged(scored, batch_id, first, last)

    def _store_flagged(self, scored: DataFrame, batch_id: int, first: int, last: int) -> None:
        """Upsert the flagged windows of a batch, which start from ``first`` to ``last``, and emit their change events."""
        spark = scored.sparkSession
        flagged = lake.read_batch(spark, self.scored_path, batch_id, scored.schema).where(F.col("flagged")).drop("flagged")
        micros = batch_write_time(spark, self.table_path, batch_id, self.clock)
        stamped = flagged.withColumn("updated_at", F.timestamp_micros(F.lit(micros)))
        stamped = self._with_detected_at(stamped, batch_id, first, last)
        lake.write_batch(stamped, self.table_path, batch_id)
        if self.changes_path:
            written = lake.read_batch(spark, self.table_path, batch_id, stamped.schema)
            ev = written.select("symbol", "window_start",
                                F.to_json(F.struct(*[F.col(c) for c in (*ANOMALY_COLUMNS, "detected_at", "updated_at")]),
                                          {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("data"))
            lake.write_batch(ev, self.changes_path + "/event=anomaly", batch_id)
        if self.jdbc:
            database.upsert_batch(flagged, write_time=F.timestamp_micros(F.lit(micros)), keys=ANOMALY_KEY,
                                  keep_first=("detected_at",), **self.jdbc)

    def _with_detected_at(self, stamped: DataFrame, batch_id: int, first: int, last: int) -> DataFrame:
        """Take ``detected_at`` from the key's earliest stored version, else this batch's time.

        An earlier version of a key has the same ``window_start``, so only parts that reach into this batch's
        window-start range, ``first`` to ``last`` in epoch microseconds, are listed and read.  What a trigger reads does not grow with the
        table's age.
        """
        spark = stamped.sparkSession
        if self._ranges is None:
            self._ranges = lake.part_ranges(spark, self.table_path, F.unix_micros("window_start"))
        own = lake.batch_label(batch_id)
        near = [part for part, (low, high) in self._ranges.items() if part < own and low <= last and first <= high]
        self._ranges[own] = (first, last)
        if not near:
            return stamped.withColumn("detected_at", F.col("updated_at"))
        known = T.StructType([*[stamped.schema[c] for c in ANOMALY_KEY], T.StructField("detected_at", T.TimestampType())])
        earlier = (spark.read.schema(known).parquet(*[lake.part_path(self.table_path, part) for part in near])
                   .where(F.col("window_start").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
                   .groupBy(*ANOMALY_KEY).agg(F.min("detected_at").alias("_first")))
        return (stamped.join(earlier, on=list(ANOMALY_KEY), how="left")
                .withColumn("detected_at", F.coalesce("_first", "updated_at")).drop("_first"))


@dataclass
class UpsertSink:
    """Merges each batch of an update log into a keyed lake table.

    Matching keys are replaced whole, new keys inserted and nothing is deleted.  A batch may hold several versions of
    a key; the one with the highest ``version`` counts.
    """

    table_path: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    version: str = "batch_id"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lake.write_batch(latest_versions(batch, self.keys, self.columns, self.version), self.table_path, batch_id)


@dataclass
class LateTradeSink:
    """Splits trades as a watermark does: those more than ``delay_ms`` behind earlier triggers go to a side output.

    The largest event time of all triggers so far is kept beside the output, one small part per trigger, so a trigger
    that runs again compares with the same time.  ``on_time_path`` takes the other trades, if they are wanted.
    """

    late_path: str
    delay_ms: int
    on_time_path: str | None = None
    _newest: tuple[int, int | None] = (-1, None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, seen_path = batch.sparkSession, f"{self.late_path.rstrip('/')}_newest"
        if self._newest[0] != batch_id - 1:
            stored = lake.read_batch(spark, seen_path, batch_id - 1, SEEN) if batch_id > 0 else None
            self._newest = (batch_id - 1, stored.first().newest_ms if stored else None)
        before = self._newest[1]
        if before is None:
            own = batch.agg(F.max("trade_ts").alias("newest_ms")).first().newest_ms
            if self.on_time_path:
                lake.write_batch(batch, self.on_time_path, batch_id)
        else:
            # The job that writes the late trades also finds the newest event time.
            seen = Observation()
            marked = (batch.observe(seen, F.max("trade_ts").alias("newest_ms"))
                      .withColumn("lag_ms", F.lit(before).cast("bigint") - F.col("trade_ts")))
            late = F.coalesce(F.col("lag_ms") > self.delay_ms, F.lit(False))
            lake.write_batch(marked.where(late).withColumn("newest_event_time", F.timestamp_millis(F.lit(before).cast("bigint"))),
                             self.late_path, batch_id)
            own = seen.get["newest_ms"]
            if self.on_time_path:
                lake.write_batch(marked.where(~late).drop("lag_ms"), self.on_time_path, batch_id)
        now = max((ms for ms in (before, own) if ms is not None), default=None)
        state = spark.range(0, 1, 1, 1).select(F.lit(now).cast("bigint").alias("newest_ms"))
        lake.write_batch(state, seen_path, batch_id)
        self._newest = (batch_id, now)


@dataclass
class RecordSink:
    """Writes each batch of key/value records (and optional rejects) as files, one part per batch."""

    path: str
    rejects_path: str | None = None
    split: object = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.split:
            lake.write_batch(batch, self.path, batch_id)
            return
        with _Persisted(batch) as b:
            good, bad = self.split(b)
            lake.write_batch(good, self.path, batch_id)
            if bad is not None and self.rejects_path:
                lake.write_batch(bad, self.rejects_path, batch_id)


def _now_micros(clock) -> int:
    if clock:
        return int(clock())
    return time.time_ns() // 1000


def batch_write_time(spark, path: str, batch_id: int, clock=None) -> int:
    """Write time of a batch in epoch microseconds, kept stable when the batch runs again.

    The first run takes the clock; a replay reuses the ``updated_at`` already
    stored in that batch's part, so replaying changes nothing.
    """
    if not lake.has_batch(spark, path, batch_id):
        return _now_micros(clock)
    part = lake.part_path(path, lake.batch_label(batch_id))
    try:
        row = spark.read.parquet(part).agg(F.max(F.unix_micros("updated_at"))).first()
        if row is not None and row[0] is not None:
            return int(row[0])
    except AnalysisException:
        pass
    return _now_micros(clock)
