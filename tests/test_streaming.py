"""Streams equal batch results; sinks survive replayed batches and restarts."""

import datetime as dt
import glob
import json
import os
import shutil
import uuid

import pytest

from candlewick.config import DEFAULTS
from candlewick.plans import trades
from candlewick.session import new_run_dir
from candlewick.sources import transport
from candlewick.streaming import jobs, sinks
from tests.compare import assert_rows_equal

ONCE = {"availableNow": True}


def spooled(spark, data_dir, run, per_file=5000):
    return transport.spool_for_replay(transport.read_records(spark, data_dir), f"{run}/topic", per_file,
                                      order=transport.CONSUMER_ORDER)


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_spool_cuts_ordered_stretches_written_oldest_first(spark, sf001, files_per_trigger):
    run = new_run_dir(spark, "test-spool")
    path = transport.spool_for_replay(transport.read_records(spark, sf001), f"{run}/topic", 700,
                                      order=transport.CONSUMER_ORDER, files_per_trigger=files_per_trigger)
    files = sorted(glob.glob(f"{path.replace('file:', '')}/*.parquet"), key=os.path.getmtime)
    triggers = [files[i:i + files_per_trigger] for i in range(0, len(files), files_per_trigger)]
    records = transport.read_records(spark, sf001)
    total = records.count()
    assert len(triggers) == -(-total // 700)
    keys, rows = [], 0
    for own in triggers:
        stretch = spark.read.parquet(*own).select(*transport.CONSUMER_ORDER).collect()
        assert len(stretch) == min(700, total - rows)
        rows += len(stretch)
        keys.append((min(stretch), max(stretch)))
    assert all(earlier[1] <= later[0] for earlier, later in zip(keys, keys[1:]))
    assert rows == total


def test_spool_without_order_keeps_every_row_under_the_cap(spark, sf001):
    run = new_run_dir(spark, "test-unordered-spool")
    records = transport.read_records(spark, sf001)
    path = transport.spool_for_replay(records, f"{run}/topic", 700, files_per_trigger=2)
    files = glob.glob(f"{path.replace('file:', '')}/*.parquet")
    assert all(spark.read.parquet(f).count() <= 350 for f in files)
    assert_rows_equal(spark.read.parquet(path).collect(), records.collect())


@pytest.mark.parametrize("retention_ms", [None, 10 ** 12])
def test_dedup_stream_drops_late_trades_at_once_and_remembers_their_ids(spark, retention_ms):
    import json
    from candlewick.schemas import TRANSPORT_RECORD
    run = new_run_dir(spark, "test-dedup-late")
    live = f"{run}/live"
    t0 = 1740996000000  # 2025-03-03T10:00:00Z in epoch ms

    def rec(tid, symbol, price, event_s, ingest, offset):
        trade = dict(trade_id=tid, exchange="x", symbol=symbol, price=price, quantity=1.0, side="BUY",
                     trade_ts=t0 + event_s * 1000, ingest_ts=ingest)
        return (None, json.dumps(trade).encode(), "t", 0, offset, dt.datetime(2025, 3, 3, 10), 0)

    batches = [
        [rec("x:1", "A", 1.0, 0, 5, 0), rec("x:1", "A", 2.0, 1, 3, 1), rec("x:2", "A", 1.0, 2, 1, 2)],
        [rec("x:3", "A", 1.0, 300, 1, 3)],                       # the watermark moves to 10:04:45
        [rec("x:4", "A", 1.0, 280, 1, 4), rec("x:5", "A", 1.0, 310, 1, 5),
         rec("x:1", "A", 9.0, 320, 1, 6)],                        # x:4 is late in the very next trigger
        [rec("x:4", "B", 1.0, 330, 1, 7), rec("x:6", "A", 1.0, 331, 1, 8)],  # x:4 stays seen
    ]
    for rows in batches:  # one file per trigger, written in order
        spark.createDataFrame(rows, TRANSPORT_RECORD).coalesce(1).write.mode("append").parquet(live)
    unique = jobs.accepted_unique_trades(jobs.TradeSource(path=live).read(spark), retention_ms=retention_ms)
    writer = (unique.writeStream.outputMode("append").foreachBatch(sinks.RecordSink(f"{run}/out"))
              .option("checkpointLocation", f"{run}/ck").trigger(**ONCE))
    jobs.start_query(spark, writer).awaitTermination()
    got = sorted((r.trade_id, r.symbol, r.price) for r in spark.read.parquet(f"{run}/out").collect())
    expected = [("x:1", "A", 2.0), ("x:2", "A", 1.0), ("x:3", "A", 1.0), ("x:5", "A", 1.0), ("x:6", "A", 1.0)]
    if retention_ms is not None:
        # With a retention, Spark discards late rows before keyed state sees them, so the late
        # copy of x:4 does not mark its id and the later trade of that id passes.
        expected.insert(3, ("x:4", "B", 1.0))
    assert got == expected


def test_scale_settings_size_partitions_by_input_and_cores():
    from candlewick.session import PARTITION_BYTES, batch_scale_settings, stream_settings
    big = batch_scale_settings(100 * 2 ** 40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // PARTITION_BYTES
    small = batch_scale_settings(10 ** 6, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert stream_settings(8)["spark.sql.shuffle.partitions"] == "16"


def test_exact_dedup_settings_apply_only_while_a_query_starts(spark):
    from candlewick.operators.dedup import EXACT_STREAM_SETTINGS
    run = new_run_dir(spark, "test-settings")
    live = f"{run}/live"
    os.makedirs(live.replace("file:", ""))
    before = {k: spark.conf.get(k, None) for k in EXACT_STREAM_SETTINGS}
    q = jobs.start_dedup(spark, jobs.TradeSource(path=live), f"{run}/out", f"{run}/ck", ONCE)
    q.awaitTermination()
    assert {k: spark.conf.get(k, None) for k in EXACT_STREAM_SETTINGS} == before


def test_partitions_of_a_stream_suit_its_triggers_and_not_the_session(spark, sf001):
    run = new_run_dir(spark, "test-partitions")
    src = jobs.TradeSource(path=spooled(spark, sf001, run), files_per_trigger=1000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        jobs.start_anomalies(spark, src, f"{run}/scored", f"{run}/anomalies", f"{run}/ck", trigger=ONCE).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for operator in glob.glob(f"{run.replace('file:', '')}/ck/state/*"):
        assert len(glob.glob(f"{operator}/[0-9]*")) == DEFAULTS.trigger_partitions


def jobs_of(spark, action):
    """How many Spark jobs an action runs."""
    group = f"test-{uuid.uuid4()}"
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_shares_of_a_topic_hold_every_record_once_under_the_cap(spark, sf001):
    run = new_run_dir(spark, "test-shares")
    records = transport.read_records(spark, sf001)
    paths = transport.spool_in_shares(records, f"{run}/topic", 3, 700)
    assert len(paths) == 3
    for path in paths:
        files = glob.glob(f"{path.replace('file:', '')}/*.parquet")
        assert files and all(spark.read.parquet(f).count() <= 700 for f in files)
    shares = [spark.read.parquet(path).select(*transport.TRANSPORT_COLUMNS) for path in paths]
    assert_rows_equal(shares[0].union(shares[1]).union(shares[2]).collect(), records.collect())


def test_dedup_state_on_a_local_disk_has_one_checksum_per_file(spark, sf001):
    run = new_run_dir(spark, "test-state-files")
    jobs.start_dedup(spark, jobs.TradeSource(path=spooled(spark, sf001, run)), f"{run}/out", f"{run}/ck", ONCE).awaitTermination()
    files = [name for _, _, names in os.walk(f"{run.replace('file:', '')}/ck/state") for name in names if ".delta" in name]
    deltas = [name for name in files if name.endswith(".delta")]
    assert deltas and len(files) == 2 * len(deltas)


def test_exact_dedup_shuffles_a_trigger_once(spark, sf001):
    run = new_run_dir(spark, "test-dedup-shuffles")
    q = jobs.start_dedup(spark, jobs.TradeSource(path=spooled(spark, sf001, run), files_per_trigger=1000), f"{run}/out", f"{run}/ck", ONCE)
    q.awaitTermination()
    plan = q._jsq.explainInternal(False)
    assert "StreamingDeduplicateWithinWatermark" in plan
    assert plan.count("Exchange ") == 1
