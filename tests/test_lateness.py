"""Late-arrival measures: the running maximum of earlier event times, checked by plain Python."""

import datetime as dt
import json
import random

from candlewick.operators import contract as K
from candlewick.operators import lateness as L
from candlewick.schemas import TRANSPORT_RECORD

BASE = dt.datetime(2025, 3, 3)


def record(i, arrival_s, event_ms, partition=0, **over):
    trade = dict(trade_id=f"x:{i}", exchange="x", symbol="BTC-USD", price=100.0, quantity=1.0,
                 side="BUY", trade_ts=event_ms, ingest_ts=event_ms + 1)
    trade.update(over)
    return (None, json.dumps(trade).encode(), "t", partition, i, BASE + dt.timedelta(seconds=arrival_s), 0)


def lateness_of(spark, rows, delay_ms=15_000):
    records = spark.createDataFrame(rows, TRANSPORT_RECORD)
    trades = K.accepted(K.check_records(records), extra=("timestamp",))
    return L.arrival_lateness(trades, delay_ms=delay_ms)


def test_watermark_test_is_strict_and_ignores_rejected_records(spark):
    rows = [
        record(0, 0, 100_000),
        record(1, 1, 200_000),
        record(2, 2, 185_000),                 # exactly 15 s behind: kept
        record(3, 3, 184_999),                 # 15.001 s behind: late
        record(4, 3, 50_000, partition=1),     # same broker second, later partition: late
        record(5, 4, 900_000, price=0.0),      # refused by the contract, so it moves nothing
        record(6, 5, 190_000),                 # 10 s behind 200 s: kept
        (None, b"not-json", "t", 0, 7, BASE + dt.timedelta(seconds=6), 0),
    ]
    rows.append(rows[3])                       # the same record delivered twice (same partition and offset)
    got = {(r.offset, r.late, r.behind_ms) for r in lateness_of(spark, rows).collect()}
    assert got == {(0, False, None), (1, False, -100_000), (2, False, 15_000), (3, True, 15_001),
                   (4, True, 150_000), (6, False, 10_000)}


def test_matches_a_plain_scan_across_many_partitions(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        arrival = rng.randrange(0, 4000)
        event = arrival * 1000 - (rng.choice([0, 0, 0, 500, 20_000, 3_600_000]) if rng.random() < 0.3 else 0)
        rows.append(record(i, arrival, max(event, 0), partition=rng.randrange(3), symbol=rng.choice("ABC")))
    # Keep the range partitions apart so earlier partitions' maxima must be folded in.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lateness = lateness_of(spark, rows)
        out = lateness.select("offset", "late", "newest_before_ms").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    ordered = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    newest, expected = None, {}
    for r in ordered:
        event = json.loads(r[1])["trade_ts"]
        expected[r[4]] = (newest is not None and newest - event > 15_000, newest)
        newest = event if newest is None else max(newest, event)
    assert {r.offset: (r.late, r.newest_before_ms) for r in out} == expected
    assert sum(late for late, _ in expected.values()) > 50


def test_report_counts_every_bucket(spark):
    rows = [record(0, 0, 3_600_000), record(1, 1, 7_300_000), record(2, 2, 3_700_000, symbol="ETH-USD")]
    report = L.lateness_report(lateness_of(spark, rows)).collect()
    assert [(r.symbol, r.bucket_start.hour, r.trades, r.late_trades, r.max_behind_sec) for r in report] == [
        ("BTC-USD", 1, 1, 0, None), ("BTC-USD", 2, 1, 0, None), ("ETH-USD", 1, 1, 1, 3600.0)]
