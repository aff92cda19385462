"""Decoding, validation and the trade contract on transport records."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from candlewick.operators import contract as K
from candlewick.operators import decode as D
from candlewick.plans import trades
from candlewick.schemas import TRANSPORT_RECORD
from candlewick.session import new_run_dir
from tests.compare import assert_rows_equal

FIELDS = ("trade_id", "exchange", "symbol", "price", "quantity", "side", "trade_ts", "ingest_ts")
MAX_TS = 253402300799999


def records(spark, values):
    ts = dt.datetime(2024, 1, 1)
    rows = [(None, v if v is None or isinstance(v, (bytes, bytearray)) else v.encode("utf-8"),
             "t", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TRANSPORT_RECORD)


def trade_json(**over):
    base = dict(trade_id="x:1", exchange="x", symbol="BTC-USD", price=100.0, quantity=1.0,
                side="BUY", trade_ts=1700000000000, ingest_ts=1700000000001)
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_valid_and_dead_letter_split(spark):
    df = records(spark, [trade_json(), "not-json"])
    decoded = D.decode_records(df)
    valid = D.valid_trades(decoded).collect()
    assert len(valid) == 1
    assert valid[0].event_time == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert [r.value for r in D.malformed_records(decoded).collect()] == ["not-json"]


def test_malformed_cases(spark):
    values = [None, "", "null", "{}", "[]", '[{"trade_id": "a"}]', '"text"', trade_json(trade_id=None),
              trade_json(trade_id=...)]
    bad = D.malformed_records(D.decode_records(records(spark, values))).collect()
    assert len(bad) == len(values)


def test_neither_valid_nor_malformed(spark):
    values = [trade_json(price=0.0), trade_json(price="1.5"), trade_json(quantity=-1.0), trade_json(symbol=...)]
    decoded = D.decode_records(records(spark, values))
    assert D.valid_trades(decoded).count() == 0
    assert D.malformed_records(decoded).count() == 0


def test_nan_price_passes_the_lenient_filter_but_not_the_contract(spark):
    df = records(spark, ['{"trade_id": "a", "exchange": "x", "symbol": "S", "price": NaN, "quantity": 1.0, '
                         '"side": "BUY", "trade_ts": 1, "ingest_ts": 2}'])
    assert D.valid_trades(D.decode_records(df)).count() == 1
    assert K.contract_rejects(df).first().reason == "bad_price"


@pytest.mark.parametrize("value,reason", [
    (None, "undecodable"), ("", "undecodable"), ("null", "undecodable"), ("[]", "undecodable"),
    ("{", "undecodable"), (b"\xff\xfe{}", "undecodable"),
    ("{}", "missing_field"), (trade_json(side=None), "missing_field"), (trade_json(ingest_ts=...), "missing_field"),
    (trade_json(price="1.5"), "bad_type"), (trade_json(symbol=12), "bad_type"), (trade_json(trade_ts=1.5e12), "bad_type"),
    (trade_json(price=0.0), "bad_price"), (trade_json(price=-1.0), "bad_price"),
    (trade_json(quantity=-1.0), "bad_quantity"), (trade_json(quantity=float("inf")), "bad_quantity"),
    (trade_json(side="buy"), "bad_side"), (trade_json(side="HOLD"), "bad_side"),
    (trade_json(trade_ts=9223372036854775807), "bad_time"), (trade_json(trade_ts=-1), "bad_time"),
    (trade_json(quantity=0.0), None), (trade_json(symbol=" btc/usd "), None),
])
def test_reject_reasons(spark, value, reason):
    checked = K.check_records(records(spark, [value])).first()
    assert checked.reason == reason


def test_accepted_symbol_is_upper_cased_with_white_space_kept(spark):
    row = K.contract_trades(records(spark, [trade_json(symbol=" btc-usd ")])).first()
    assert row.symbol == " BTC-USD "


def _python_reason(v):
    """The contract, written out in plain Python as a second opinion."""
    if v is None:
        return "undecodable", None
    try:
        d = json.loads(v.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "undecodable", None
    if not isinstance(d, dict):
        return "undecodable", None
    if any(d.get(f) is None for f in FIELDS):
        return "missing_field", None
    is_num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    is_int = lambda x: isinstance(x, int) and not isinstance(x, bool)
    if (not all(isinstance(d[f], str) for f in ("trade_id", "exchange", "symbol", "side"))
            or not all(is_num(d[f]) for f in ("price", "quantity"))
            or not all(is_int(d[f]) for f in ("trade_ts", "ingest_ts"))
            or not -2**63 <= d["ingest_ts"] < 2**63):
        return "bad_type", None
    p, q = float(d["price"]), float(d["quantity"])
    if not math.isfinite(p) or p <= 0:
        return "bad_price", None
    if not math.isfinite(q) or q < 0:
        return "bad_quantity", None
    if d["side"] not in ("BUY", "SELL"):
        return "bad_side", None
    if not 0 <= d["trade_ts"] <= MAX_TS:
        return "bad_time", None
    return None, d


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rejects_match_plain_python(spark, which):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{which}"
    rows = pq.read_table(f"{data_dir}/trade_records.parquet").to_pylist()
    expected, accepted = [], 0
    for r in rows:
        reason, _ = _python_reason(r["value"])
        if reason is None:
            accepted += 1
        else:
            text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
            expected.append((r["partition"], r["offset"], text, reason))
    assert_rows_equal(trades.trade_rejects(spark, data_dir).collect(), expected)
    assert trades.contract_trades(spark, data_dir).count() == accepted
    assert accepted + len(expected) == len(rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, which):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{which}"
    rows = pq.read_table(f"{data_dir}/trade_records.parquet").to_pylist()

    def typed(d, f):
        v = d.get(f)
        if f in ("trade_id", "exchange", "symbol", "side"):
            return v if isinstance(v, str) else None
        if f in ("price", "quantity"):
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None

    expected_valid, expected_bad = [], []
    for r in rows:
        v = r["value"]
        text = None if v is None else v.decode("utf-8", errors="replace")
        try:
            d = json.loads(text) if text is not None else None
        except ValueError:
            d = None
        if not isinstance(d, dict):
            expected_bad.append((text,))
            continue
        t = [typed(d, f) for f in FIELDS]
        if t[0] is None:
            expected_bad.append((text,))
            continue
        price, qty = t[3], t[4]
        ok = (t[2] is not None and price is not None and qty is not None
              and (price > 0 or math.isnan(price)) and (qty >= 0 or math.isnan(qty)))
        if ok:
            ts = t[6]
            et = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)) if ts is not None and 0 <= ts <= MAX_TS else None
            expected_valid.append((*t, r["partition"], r["offset"], et))
    assert_rows_equal(trades.valid_trades(spark, data_dir).collect(), expected_valid)
    assert_rows_equal(trades.malformed_records(spark, data_dir).collect(), expected_bad)
    assert trades.decoded_records(spark, data_dir).count() == len(rows)


def test_dedup_keeps_earliest_receipt(spark):
    values = [trade_json(trade_id="a", price=1.0, ingest_ts=5), trade_json(trade_id="a", price=2.0, ingest_ts=3),
              trade_json(trade_id="b", symbol="ETH-USD", ingest_ts=7), trade_json(trade_id="b", symbol="ETH-USD", ingest_ts=7)]
    from candlewick.operators.dedup import dedup_earliest
    out = dedup_earliest(K.contract_trades(records(spark, values))).orderBy("trade_id").collect()
    assert [(r.trade_id, r.price, r.offset) for r in out] == [("a", 2.0, 1), ("b", 100.0, 2)]


def test_dedup_by_symbol_and_id_keeps_different_symbols_apart(spark):
    values = [trade_json(trade_id="k:1", symbol="BTC-USD"), trade_json(trade_id="k:1", symbol="ETH-USD")]
    from candlewick.operators.dedup import dedup_earliest
    t = K.contract_trades(records(spark, values))
    assert dedup_earliest(t).count() == 1
    assert dedup_earliest(t, keys=("symbol", "trade_id")).count() == 2


def test_republished_values_decode_back_unchanged(spark, sf001):
    out = trades.republish_trades(spark, sf001)
    back = D.decode_records(out.select(F.col("key").cast("binary").alias("key"),
                                       F.col("value").cast("binary").alias("value"),
                                       F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                       F.lit(0).cast("bigint").alias("offset"),
                                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")))
    got = back.select("trade.*").collect()
    want = trades.deduplicated_trades(spark, sf001).select(*FIELDS).collect()
    assert_rows_equal(got, want)
    keys = out.select("key", F.get_json_object("value", "$.symbol").alias("s")).where("key != s").count()
    assert keys == 0


@pytest.mark.parametrize("job, keys", [
    (trades.candle_backfill, ["symbol", "window_start"]),
    (trades.anomaly_backfill, ["symbol", "window_start", "metric"]),
    (trades.trade_rejects, None),  # refused records may repeat
])
def test_backfills_and_rejects_are_written_as_tables(spark, sf001, job, keys):
    path = new_run_dir(spark, "test-table")
    returned = job(spark, sf001, table_path=path)
    stored = spark.read.parquet(path)
    assert stored.count() > 0
    assert_rows_equal(returned.collect(), stored.collect())
    if keys:
        assert stored.select(keys).distinct().count() == stored.count()
    with pytest.raises(AnalysisException):
        job(spark, sf001, table_path=path)
