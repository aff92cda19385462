"""Latency and throughput reports, and the replay-file scan."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from candlewick.operators import monitoring as M
from candlewick.plans import monitoring, replay
from tests.compare import assert_rows_equal

RECEIPT = "receipt_id bigint, kind string, data string, received_at timestamp"
T0 = dt.datetime(2025, 3, 3)


def receipts(spark, latencies_ms, kind="candle"):
    rows = []
    for i, ms in enumerate(latencies_ms):
        stamp = T0.isoformat() + "+00:00"
        rows.append((i, kind, json.dumps({"updated_at": stamp}), T0 + dt.timedelta(milliseconds=ms)))
    return spark.createDataFrame(rows, RECEIPT)


def test_nearest_rank_percentiles(spark):
    r = M.latency_report(receipts(spark, [1, 2, 3, 4])).first()
    assert (r.frames, r.p50_ms, r.p95_ms, r.p99_ms, r.max_ms) == (4, 3.0, 4.0, 4.0, 4.0)


def test_unstamped_frames_count_without_latency(spark):
    rows = [(1, "ping", "", T0), (2, "ping", "{}", T0), (3, "hello", "{trunc", T0),
            (4, "anomaly", json.dumps({"detected_at": "2025-03-03T00:00:00"}), T0 + dt.timedelta(microseconds=1500)),
            (5, "anomaly", json.dumps({"updated_at": "", "detected_at": "2025-03-03T00:00:00+00:00"}),
             T0 - dt.timedelta(milliseconds=2))]
    out = {r.kind: r for r in M.latency_report(spark.createDataFrame(rows, RECEIPT)).collect()}
    assert out["ping"].frames == 2 and out["ping"].p50_ms is None
    assert out["hello"].frames == 1 and out["hello"].max_ms is None
    # Latencies 1.5 and -2.0 (clock skew): index round(0.5 x 1) = 0 with halves to even.
    assert (out["anomaly"].p50_ms, out["anomaly"].max_ms) == (-2.0, 1.5)
    assert out["anomaly"].p95_ms == 1.5


def python_latency(data, received):
    try:
        d = json.loads(data)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    stamp = d.get("updated_at") if isinstance(d.get("updated_at"), str) and d.get("updated_at") else d.get("detected_at")
    if not isinstance(stamp, str):
        return None
    try:
        s = dt.datetime.fromisoformat(stamp)
    except ValueError:
        return None
    if s.tzinfo is None:
        s = s.replace(tzinfo=dt.timezone.utc)
    r = received if received.tzinfo else received.replace(tzinfo=dt.timezone.utc)
    delta = r - s
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) / 1000.0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latency_report_matches_plain_python(spark, which):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{which}"
    rows = pq.read_table(f"{data_dir}/change_receipts.parquet").to_pylist()
    kinds = {}
    for r in rows:
        kinds.setdefault(r["kind"], []).append(python_latency(r["data"], r["received_at"]))
    expected = []
    for kind, lats in kinds.items():
        vals = sorted(v for v in lats if v is not None)
        n = len(vals)
        pick = lambda p: round(vals[round(p * (n - 1))], 3) if n else None
        expected.append((kind, len(lats), pick(0.5), pick(0.95), pick(0.99), round(vals[-1], 3) if n else None))
    assert_rows_equal(monitoring.delivery_latency_report(spark, data_dir).collect(), expected)
    approx = {r.kind: r for r in monitoring.delivery_latency_approx(spark, data_dir).collect()}
    for kind, lats in kinds.items():
        vals = sorted(v for v in lats if v is not None)
        n = len(vals)
        a = approx[kind]
        assert a.frames == len(lats)
        for name, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            got = getattr(a, name)
            if n == 0:
                assert got is None
                continue
            exact = round(p * (n - 1))
            ranks = [i for i, v in enumerate(vals) if round(v, 3) == got]
            assert ranks and min(abs(i - exact) for i in ranks) <= 0.01 * n + 1


def test_throughput_single_add_and_removes(spark):
    lines = [json.dumps({"add": {"path": "a", "modificationTime": 1000, "stats": json.dumps({"numRecords": 5})}}),
             json.dumps({"remove": {"path": "a"}}), "", json.dumps({"add": {"path": "b", "stats": None}})]
    df = spark.createDataFrame([("/t", 0, i, l) for i, l in enumerate(lines)],
                               "table_path string, version bigint, line_no int, line string")
    r = M.throughput_report(df).first()
    assert (r.total_records, r.add_actions, r.first_ms, r.last_ms, r.span_seconds) == (5, 1, 1000, 1000, 0.0)
    assert r.records_per_sec is None and r.adds_per_sec is None
