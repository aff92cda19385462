"""Transport records of published trades: a Kafka topic or a captured copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import DEFAULTS
from candlewick.schemas import TRANSPORT_RECORD
from candlewick.sources.tables import read_table

TRANSPORT_COLUMNS = [f.name for f in TRANSPORT_RECORD.fields]

# Replay order of a captured topic: a consumer reads all partitions side by
# side, so records come roughly in broker append time, each partition in
# offset order.
CONSUMER_ORDER = ("timestamp", "partition", "offset")

# The folders of a table that several streams read or write at once.
SHARE_COL = "share"


def read_records(spark: SparkSession, data_dir: str, table: str = "trade_records") -> DataFrame:
    """A captured topic table in the Kafka source's shape, as a batch DataFrame."""
    return read_table(spark, data_dir, table).select(*TRANSPORT_COLUMNS)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULTS.trade_topic,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int = DEFAULTS.max_records_per_trigger,
                      extra_options: dict | None = None) -> DataFrame:
    """The live trade topic as a stream of transport records.

    Starts at ``starting_offsets`` (latest on a live topic), caps each trigger
    at ``max_offsets_per_trigger`` records and does not fail when offsets have
    been aged out of the topic.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false")
              .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*TRANSPORT_COLUMNS)


def spool_for_replay(records: DataFrame, path: str,
                     records_per_trigger: int = DEFAULTS.max_records_per_trigger,
                     order: tuple[str, ...] | None = None, files_per_trigger: int = 1) -> str:
    """Lay a captured table out as a replayable file stream.

    Read with ``files_per_trigger`` files per trigger, the stream admits at most
    ``records_per_trigger`` rows each time, like the Kafka source's per-trigger cap.

    Without an ``order``, every task writes its own rows as small files, in one job
    and without a shuffle.  With one, the table is cut into consecutive stretches
    of ``records_per_trigger`` rows, each dealt to ``files_per_trigger`` files, and all
    files are written by one parallel job.  A file stream takes files in
    modification-time order, so their times are set afterwards, in the order of the
    stretches; that needs a file system that stores them (local disks, HDFS).
    Numbering runs over the whole cluster (see
    :func:`candlewick.operators.ranks.ordered_positions`).  A live feed is read
    from the broker.
    """
    from candlewick.operators.ranks import ordered_positions

    per_trigger = int(records_per_trigger)
    if order is None:
        per_file = max(1, per_trigger // files_per_trigger)
        records.write.mode("errorifexists").option("maxRecordsPerFile", per_file).parquet(path)
        return path
    numbered = ordered_positions(records, order, "_pos")
    last = numbered.agg(F.max("_pos")).first()[0]
    if last is None:
        records.limit(0).write.mode("errorifexists").parquet(path)
        return path
    stretches = last // per_trigger + 1
    # Rows are dealt by position, so each full stretch has the same number of files and every file some rows.
    number = F.floor(F.col("_pos") / per_trigger) * files_per_trigger + F.col("_pos") % files_per_trigger
    (numbered.repartitionById(stretches * files_per_trigger, number.cast("int")).drop("_pos")
     .write.mode("errorifexists").parquet(path))
    _set_file_order(records.sparkSession, path)
    return path


def spool_in_shares(records: DataFrame, path: str, shares: int,
                    records_per_trigger: int = DEFAULTS.max_records_per_trigger) -> list[str]:
    """Deal a captured table to up to ``shares`` replayable file streams, and return their folders.

    Like a topic's partitions among the consumers of a group, each stream reads its own share, at most
    ``records_per_trigger`` rows (one file) at a time.  For streams whose rows are independent of each other.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    stretch = F.floor(in_task / int(records_per_trigger)) + F.spark_partition_id()
    (records.withColumn(SHARE_COL, (stretch % shares).cast("int"))
     .write.mode("errorifexists").option("maxRecordsPerFile", int(records_per_trigger)).partitionBy(SHARE_COL).parquet(path))
    spark = records.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(f.getPath().toString() for f in found if f.isDirectory())


def _set_file_order(spark: SparkSession, path: str) -> None:
    """Set the modification times of a written table's files, a millisecond apart, in the order of their tasks."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")]
    found.sort(key=lambda f: int(f.getPath().getName().split("-")[1]))
    first = max(f.getModificationTime() for f in found) - len(found)
    for i, f in enumerate(found):
        files.setTimes(f.getPath(), first + i, -1)
    if files.getFileStatus(found[0].getPath()).getModificationTime() != first:
        raise OSError(f"the file system of {path} does not keep modification times, which order a replay")


def read_record_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A spooled topic folder (see :func:`spool_for_replay`) as a stream of transport records.

    Missing files are ignored rather than failing the query, the file-source
    counterpart of tolerating lost offsets.
    """
    return (spark.readStream.schema(TRANSPORT_RECORD)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("ignoreMissingFiles", "true")
            .parquet(path))
