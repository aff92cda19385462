"""The continuous pipeline: raw ingest, candles and anomalies as streaming queries.

Three independent queries read the trade topic, each with its own
checkpoint, on one trigger interval:

* raw: decode every record; valid trades are appended to the raw table and
  malformed text to the dead letters (nothing deduplicated);
* candles: accept by the trade contract, drop repeated ids and trades behind
  the watermark, aggregate candles in update mode, upsert each batch;
* anomalies: the same trades scored over sliding windows, flagged windows
  upserted with a fixed first detection time.

Any query ending ends the job.  Late rows are dropped by the watermark in
the candle and anomaly queries only; the raw table keeps everything.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.config import DEFAULTS, Settings
from candlewick.operators import anomalies as A
from candlewick.operators import candles as C
from candlewick.operators import contract as K
from candlewick.operators import decode as D
from candlewick.operators.dedup import (EXACT_STREAM_SETTINGS, dedup_earliest_stream,
                                        dedup_earliest_stream_keyed, dedup_within_watermark, inclusive)
from candlewick.operators.publish import publish_frames
from candlewick.schemas import TRANSPORT_RECORD
from candlewick.sources import transport
from candlewick.streaming import sinks


@dataclass
class TradeSource:
    """Where the trade stream comes from: a Kafka topic or a spooled topic folder."""

    bootstrap_servers: str | None = None
    topic: str = DEFAULTS.trade_topic
    starting_offsets: str = "latest"
    max_records_per_trigger: int = DEFAULTS.max_records_per_trigger
    path: str | None = None
    files_per_trigger: int = 1
    kafka_options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.bootstrap_servers:
            return transport.read_kafka_stream(spark, self.bootstrap_servers, self.topic, self.starting_offsets,
                                               self.max_records_per_trigger, self.kafka_options)
        if not self.path:
            raise ValueError("give bootstrap_servers or path")
        return transport.read_record_stream(spark, self.path, self.files_per_trigger)


def _trigger(writer, trigger: dict | None, settings: Settings):
    return writer.trigger(**(trigger or {"processingTime": settings.trigger_interval}))


def accepted_unique_trades(records: DataFrame, settings: Settings = DEFAULTS,
                           keys=("trade_id",), dedup: str = "exact",
                           retention_ms: int | None = None) -> DataFrame:
    """Contract-valid trades of a record stream, one per id, with a watermark on event time.

    ``dedup="exact"`` keeps, per id, the earliest received copy as the batch
    backfill does, remembering ids for good, and drops trades behind the
    watermark (see :func:`candlewick.operators.dedup.dedup_earliest_stream`);
    with ``retention_ms`` ids are forgotten that long after their event time
    (pandas keyed state, :func:`candlewick.operators.dedup.dedup_earliest_stream_keyed`).
    ``dedup="watermark"`` uses Spark's built-in ``dropDuplicatesWithinWatermark``
    alone: bounded state, but an arbitrary copy wins within a micro-batch
    and an id repeated after its state expires passes again.
    """
    trades = K.contract_trades(records)
    if dedup == "watermark":
        return dedup_within_watermark(trades, keys, "event_time", settings.watermark_delay)
    if retention_ms is not None:
        unique = dedup_earliest_stream_keyed(trades, keys, delay=settings.watermark_delay,
                                             retention_ms=retention_ms)
        return unique.withWatermark("event_time", inclusive(settings.watermark_delay))
    return dedup_earliest_stream(trades, keys, delay=settings.watermark_delay)


# On a local disk every new checkpoint file starts processes that set its mode and look up its links, over a hundred in a
# trigger.  This class renames files without such a look-up, which is atomic there, and the disk's files have checksums
# of their own, so those of the state are not written twice.  Other file systems keep Spark's own choice.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def _is_local(spark: SparkSession, path: str) -> bool:
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getUri().getScheme() == "file"


def start_query(spark: SparkSession, writer, settings: Settings = DEFAULTS, checkpoint: str | None = None):
    """Start a streaming query under the settings that its dedup and its small triggers need.

    Every trigger runs a task for each shuffle partition and writes a file for each state partition, however few rows
    it brings.  Their number therefore suits the records of one trigger, not the session's batch jobs.

    A started query keeps its own copy of the session settings, so they are
    set only while it starts (and again on every restart through these
    functions).  Give the ``checkpoint`` folder here rather than to the writer, so that its files suit its file system.
    """
    needed = EXACT_STREAM_SETTINGS | {
        "spark.sql.shuffle.partitions": str(settings.trigger_partitions),
        # A trigger that reads earlier parts of a lake table lists them without a job of one task for each part.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
        if _is_local(spark, checkpoint):
            needed |= LOCAL_CHECKPOINT_SETTINGS
    previous = {k: spark.conf.get(k, None) for k in needed}
    for k, v in needed.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_raw(spark: SparkSession, source: TradeSource, raw_path: str, dead_letter_path: str,
              checkpoint: str, trigger: dict | None = None, settings: Settings = DEFAULTS) -> StreamingQuery:
    decoded = D.decode_records(source.read(spark))
    writer = (decoded.writeStream
              .foreachBatch(sinks.RawTradeSink(raw_path, dead_letter_path)))
    return start_query(spark, _trigger(writer, trigger, settings), settings, checkpoint)


def start_dedup(spark: SparkSession, source: TradeSource, out_path: str, checkpoint: str,
                trigger: dict | None = None, settings: Settings = DEFAULTS) -> StreamingQuery:
    trades = accepted_unique_trades(source.read(spark), settings)
    writer = (trades.writeStream.outputMode("append")
              .foreachBatch(sinks.RecordSink(out_path)))
    return start_query(spark, _trigger(writer, trigger, settings), settings, checkpoint)


def start_candles(spark: SparkSession, source: TradeSource, table_path: str, checkpoint: str,
                  changes_path: str | None = None, jdbc: dict | None = None,
                  trigger: dict | None = None, settings: Settings = DEFAULTS, clock=None) -> StreamingQuery:
    trades = accepted_unique_trades(source.read(spark), settings)
    candles = C.build_candles(trades, settings.candle_window, settings.candle_slide)
    writer = (candles.writeStream.outputMode("update")
              .foreachBatch(sinks.CandleSink(table_path, changes_path, jdbc, clock)))
    return start_query(spark, _trigger(writer, trigger, settings), settings, checkpoint)


def start_anomalies(spark: SparkSession, source: TradeSource, scored_path: str, table_path: str,
                    checkpoint: str, changes_path: str | None = None, jdbc: dict | None = None,
                    trigger: dict | None = None, settings: Settings = DEFAULTS, clock=None) -> StreamingQuery:
    trades = accepted_unique_trades(source.read(spark), settings)
    scored = A.score_windows(trades, settings.anomaly_window, settings.anomaly_slide,
                             settings.zscore_threshold, settings.min_trades)
    writer = (scored.writeStream.outputMode("update")
              .foreachBatch(sinks.AnomalySink(scored_path, table_path, changes_path, jdbc,
                                              settings.zscore_threshold, clock)))
    return start_query(spark, _trigger(writer, trigger, settings), settings, checkpoint)


def start_upserts(log: DataFrame, table_path: str, keys: tuple[str, ...], columns: tuple[str, ...], checkpoint: str,
                  trigger: dict | None = None, settings: Settings = DEFAULTS) -> StreamingQuery:
    """Keep a keyed lake table current from a stream of its update log (rows carry ``batch_id``)."""
    writer = log.writeStream.foreachBatch(sinks.UpsertSink(table_path, keys, columns))
    return start_query(log.sparkSession, _trigger(writer, trigger, settings), settings, checkpoint)


def start_late_trades(spark: SparkSession, source: TradeSource, late_path: str, checkpoint: str,
                      on_time_path: str | None = None, trigger: dict | None = None, delay_ms: int | None = None,
                      settings: Settings = DEFAULTS) -> StreamingQuery:
    """Write the accepted trades that the candle and anomaly queries drop as late to a side output.

    Give it the source and the records per trigger of those queries, as lateness depends on the triggers.
    """
    if delay_ms is None:
        row = spark.sql(f"SELECT CAST(INTERVAL {settings.watermark_delay} AS INTERVAL DAY TO SECOND) AS delay").first()
        delay_ms = round(row.delay.total_seconds() * 1000)
    writer = (K.contract_trades(source.read(spark)).writeStream
              .foreachBatch(sinks.LateTradeSink(late_path, delay_ms, on_time_path)))
    return start_query(spark, _trigger(writer, trigger, settings), settings, checkpoint)


@dataclass
class PipelinePaths:
    """Output and checkpoint folders of the pipeline under one root."""

    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def start_pipeline(spark: SparkSession, source: TradeSource, root: str, trigger: dict | None = None,
                   settings: Settings = DEFAULTS, anomalies: bool = True, jdbc_candles: dict | None = None,
                   jdbc_anomalies: dict | None = None, clock=None) -> list[StreamingQuery]:
    """Start the raw, candle and (optionally) anomaly queries, each with its own checkpoint."""
    p = PipelinePaths(root)
    queries = [
        start_raw(spark, source, p.raw_trades, p.dead_letters, p.checkpoint_raw, trigger, settings),
        start_candles(spark, source, p.candles, p.checkpoint_candles, p.changes, jdbc_candles,
                      trigger, settings, clock),
    ]
    if anomalies:
        queries.append(start_anomalies(spark, source, p.scored_windows, p.anomalies, p.checkpoint_anomalies,
                                       p.changes, jdbc_anomalies, trigger, settings, clock))
    return queries


def _until(queries: list[StreamingQuery], ended) -> None:
    """Wait until ``ended(queries)``; an error of any of them is raised.

    Only these queries are looked at: others of the same session may fail or end without any effect here.
    In the end all are stopped.
    """
    try:
        while True:
            for q in queries:
                if q.exception():
                    raise q.exception()
            running = [q for q in queries if q.isActive]
            if not running or ended(queries):
                break
            running[0].awaitTermination(1)
        for q in queries:
            if not q.isActive:
                q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has finished (for bounded triggers such as ``availableNow``).

    When one fails, the others are stopped and its error is raised.
    """
    _until(queries, lambda own: not any(q.isActive for q in own))


def run_until_any_ends(queries: list[StreamingQuery]) -> None:
    """Block until one query ends, then stop the rest; a failure is raised."""
    _until(queries, lambda own: not all(q.isActive for q in own))


@dataclass
class PublishedTopic(TradeSource):
    """A trade topic kept as files by :func:`start_publisher`, followed from its start."""

    def read(self, spark: SparkSession) -> DataFrame:
        # The topic is a folder name, and such columns come last.
        fields = sorted(TRANSPORT_RECORD.fields, key=lambda f: f.name == "topic")
        records = (spark.readStream.schema(T.StructType(fields))
                   .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.path))
        return records.where(F.col("topic") == self.topic).select(*transport.TRANSPORT_COLUMNS)


def start_publisher(frames: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None,
                    settings: Settings = DEFAULTS) -> StreamingQuery:
    """Publish the trades of a stream of venue frames, and those that can't be published to the dead-letter topic.

    Both topics are files below ``topic_path``.  Spark's file sink records which files belong to finished triggers,
    and readers go by that record, so a trigger that runs again publishes nothing twice.
    """
    writer = (publish_frames(frames, settings).writeStream.format("parquet").partitionBy("topic")
              .option("path", topic_path))
    return start_query(frames.sparkSession, _trigger(writer, trigger, settings), settings, checkpoint)


def run_to_end(feeder: StreamingQuery, followers: list[StreamingQuery]) -> None:
    """Wait until ``feeder`` has ended and ``followers`` have processed all it wrote; then stop them.

    If a follower fails or ends earlier, or the feeder fails, all are stopped and an error is raised.
    """
    def check() -> None:
        for q in followers:
            if q.exception():
                raise q.exception()
            if not q.isActive:
                raise RuntimeError(f"streaming query {q.name or q.id} ended before all input was processed")

    try:
        while feeder.isActive:
            feeder.awaitTermination(1)
            check()
        feeder.awaitTermination()
        for q in followers:
            check()
            q.processAllAvailable()
        check()
    finally:
        for q in (feeder, *followers):
            if q.isActive:
                q.stop()


def run_market_engine(spark: SparkSession, frames: DataFrame, root: str, trigger: dict | None = None,
                      settings: Settings = DEFAULTS, clock=None) -> PipelinePaths:
    """Run the whole engine over a finite stream of venue frames and return where its tables are.

    One query publishes trades; the raw, candle and anomaly queries follow the trade topic meanwhile.  Running it
    again with the same ``root`` goes on where it stopped.  For an endless stream start the same queries with a
    processing-time trigger and call :func:`run_until_any_ends`.
    """
    paths = PipelinePaths(root)
    feeder = start_publisher(frames, paths.topics, paths.checkpoint_publisher, {"availableNow": True}, settings)
    followers: list[StreamingQuery] = []
    try:
        source = PublishedTopic(path=paths.topics, topic=settings.trade_topic, files_per_trigger=1000)
        followers = start_pipeline(spark, source, root, trigger or {"processingTime": "1 second"}, settings, clock=clock)
    finally:
        if not followers:
            feeder.stop()
    run_to_end(feeder, followers)
    return paths
