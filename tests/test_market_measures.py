"""Tickers, correlations, outages, outsized and recovered trades against plain computations."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import incidents, markets, outages, turnover
from candlewick.operators.recovery import mend_records, recovered_trades
from candlewick.plans import trades
from candlewick.schemas import CANDLE, TRANSPORT_RECORD
from candlewick.sources.transport import read_records
from tests.compare import assert_rows_equal

START = dt.datetime(2025, 3, 3)


def candles(spark, closes):
    """Made-up candles from (symbol, minute, close, volume)."""
    rows = []
    for symbol, minute, close, volume in closes:
        at = START + dt.timedelta(minutes=minute)
        rows.append((symbol, at, at + dt.timedelta(minutes=1), close - 1, close + 1, close - 2, close, volume, volume, 0.0, close, 2))
    return spark.createDataFrame(rows, CANDLE)


def test_ticker_equals_a_plain_loop_over_gaps_and_days(spark):
    rng = random.Random(7)
    minutes = sorted(rng.sample(range(4 * 1440), 150)) + [6000, 6000 + 1440, 6000 + 1440 + 1439]
    closes = [("A", m, 1.0 + rng.randint(0, 9), float(rng.randint(0, 3))) for m in minutes]
    got = {r.window_start: r for r in markets.rolling_ticker(candles(spark, closes)).collect()}
    assert len(got) == len(minutes)
    for _, minute, close, _ in closes:
        day = [c for c in closes if minute - 1440 < c[1] <= minute]
        r, volume = got[START + dt.timedelta(minutes=minute)], sum(c[3] for c in day)
        opened = day[0][2] - 1
        assert (r.last, r.open_24h, r.high_24h, r.low_24h, r.volume_24h, r.trades_24h) == (
            close, opened, max(c[2] for c in day) + 1, min(c[2] for c in day) - 2, volume, 2 * len(day))
        assert r.change_pct == pytest.approx((close - opened) / opened * 100 if opened else 0)
        assert r.vwap_24h == pytest.approx(sum(c[2] * c[3] for c in day) / volume if volume else close)


def test_correlations_ignore_price_levels_and_are_null_for_constant_prices(spark):
    rng = random.Random(3)
    prices = [100 * (1 + rng.random() / 10) for _ in range(8)]
    closes = [(s, 60 * h + 5, p * k, 1.0) for h, p in enumerate(prices) for s, k in (("A", 1), ("B", 7.5))]
    closes += [("C", 60 * h, 5.0, 1.0) for h in range(8)] + [("D", 60 * h, 5.0 + h, 1.0) for h in (0, 1, 5, 7)]
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in markets.return_correlations(markets.hourly_returns(candles(spark, closes))).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert got["A", "B"] == (7, pytest.approx(1)) and got["A", "C"] == (7, None)


def test_silences_reach_over_stretches_of_time(spark):
    stretch = 40 * outages.STRETCH_CELLS
    seconds = [0, 40, 80.000001, stretch - 10, stretch + 500, 3 * stretch + 5, 3 * stretch + 6]
    rows = [(" Kraken " if i % 2 else "kraken", START + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    frames = spark.createDataFrame(rows + [(None, START + dt.timedelta(seconds=200))], "venue string, received_at timestamp")
    got = sorted(outages.venue_outages(frames).collect(), key=lambda r: r.last_seen)
    assert [r.silent_seconds for r in got] == pytest.approx([40.000001, stretch - 90.000001, 510, 2 * stretch - 495])
    for r in got:
        first = r.last_seen.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        assert r.dead_minutes == max(0, (r.resumed_at - first) // dt.timedelta(minutes=1))


def record(offset, **changes):
    """A made-up trade record; a change to None leaves the field out."""
    trade = dict(trade_id="x:1", exchange="x", symbol="btc-usd", price=1.5, quantity=2, side="BUY", trade_ts=1741000000000, ingest_ts=5) | changes
    value = json.dumps({k: v for k, v in trade.items() if v is not None})
    return (None, value.encode(), "t", 0, offset, START, 0)


def test_only_quoted_numbers_and_the_case_of_the_side_are_mended(spark):
    cases = [dict(price="1.5"), dict(quantity="2e1", side="sElL"), dict(side="buy"), {}, dict(price=" 1.5"), dict(price="NaN"), dict(price="01"),
             dict(price="-1"), dict(price="1e999"), dict(side="buy "), dict(side="HOLD", price="1"), dict(symbol=None, price="1"),
             dict(trade_ts="5"), dict(price="1.5\n")]
    records = spark.createDataFrame([record(i, **c) for i, c in enumerate(cases)] + [(None, b"not json", "t", 0, 99, START, 0)], TRANSPORT_RECORD)
    mended = mend_records(records)
    got = {r.offset: r for r in recovered_trades(mended).collect()}
    assert {i: (r.reason, r.symbol, r.price, r.quantity, r.side) for i, r in got.items()} == {
        0: ("bad_type", "BTC-USD", 1.5, 2.0, "BUY"), 1: ("bad_type", "BTC-USD", 1.5, 20.0, "SELL"), 2: ("bad_side", "BTC-USD", 1.5, 2.0, "BUY")}
    assert mended.count() == len(cases)  # all but the accepted one


def test_accepted_recovered_and_refused_records_are_all_records(spark, sf001, tmp_path):
    recovered = trades.rejected_trade_recovery(spark, sf001, f"{tmp_path}/topics")
    topics = spark.read.parquet(f"{tmp_path}/topics").groupBy(F.col("key").isNull().alias("dead")).count().collect()
    counts = {r.dead: r["count"] for r in topics}
    assert recovered.count() == counts[False] > 0
    assert trades.contract_trades(spark, sf001).count() + counts[False] + counts[True] == read_records(spark, sf001).count()


def test_incidents_equal_a_plain_loop_over_days(spark):
    rng = random.Random(5)
    at = lambda minute: START + dt.timedelta(minutes=minute)
    rows = []  # made-up anomalies: (symbol, metric, start, end), some of them days long
    for symbol in ("A", "B"):
        for start in sorted(rng.sample(range(12 * 1440), 150)):
            rows.append((symbol, rng.choice("pq"), start, start + rng.choice([1, 5, 60, 60, 4000 if start % 9 == 0 else 5])))
    rows += [("C", "p", 0, 10), ("C", "q", 0, 10), ("C", "p", 10, 12), ("C", "p", 13, 14)]
    anomalies = spark.createDataFrame([(s, m, at(a), at(b), float(a), at(b)) for s, m, a, b in rows],
                                      "symbol string, metric string, window_start timestamp, window_end timestamp, zscore double, detected_at timestamp")
    expected = []
    for symbol, _, start, end in sorted(rows, key=lambda r: (r[0], r[2])):
        if expected and expected[-1][0] == symbol and start <= expected[-1][2]:
            _, first, last, n = expected.pop()
            expected.append((symbol, first, max(last, end), n + 1))
        else:
            expected.append((symbol, start, end, 1))
    prices = candles(spark, [("C", -61, 1.0, 1.0), ("C", -60, 5.0, 1.0), ("C", 12, 8.0, 1.0), ("C", 13, 6.0, 1.0), ("C", 74, 9.0, 1.0)])
    got = incidents.anomaly_incidents(anomalies, prices).collect()
    assert_rows_equal([(r.symbol, r.started_at, r.ended_at, r.anomalies) for r in got], [(s, at(a), at(b), n) for s, a, b, n in expected])
    around = {r.started_at: (r.price_before, r.price_after, r.move_pct) for r in got if r.symbol == "C"}
    assert around == {at(0): (5.0, 6.0, pytest.approx(20)), at(13): (8.0, None, None)}


def test_equal_prices_name_the_first_venue(spark):
    rows = [(v, START, p, q) for v, p, q in [(" Kraken", 2.0, 1.0), ("binance", 2.0 + 1e-12, 3.0), ("KRAKEN", 2.0, 1.0), ("idle", 9.0, 0.0)]]
    made_up = spark.createDataFrame(rows, "exchange string, event_time timestamp, price double, quantity double").withColumn("symbol", F.lit("A"))
    row = markets.venue_price_spread(made_up).first()
    assert (row.venues, row.high_venue, row.low_venue, row.spread_bps) == (2, "binance", "binance", 0.0)


def test_turnover_converts_by_the_latest_close_however_old(spark):
    day = 1440
    rows = [("BTC-USD", 0, 100.0, 1.0), ("BTC-EUR", 5, 50.0, 2.0), ("ETH-EUR", 4, 3.0, 1.0), ("ETH-EUR", 3 * day, 4.0, 5.0),
            ("BTC-USD", 3 * day + 1, float("nan"), 0.0), ("ETH-BTC", 3 * day + 2, 0.5, 2.0), ("ETH-XYZ", 3 * day, 1.0, 1.0),
            ("ETH", 0, 1.0, 1.0), ("A-B-C", 0, 1.0, 1.0), ("-USD", 0, 1.0, 1.0), ("OLD-USD", 9 * day, 1.0, 0.0)]
    got = {((r.trade_date - START.date()).days, r.asset): (r.markets, r.turnover_usd, r.unconverted, r.share)
           for r in turnover.asset_turnover(candles(spark, rows)).collect()}
    assert got == {
        (0, "BTC"): (2, pytest.approx(100 + 50 * 2 * 2), 0, pytest.approx(1)),
        (0, "ETH"): (1, 0.0, 1, 0.0),  # the first price in EUR comes a minute later
        (3, "BTC"): (1, 0.0, 1, 0.0),
        (3, "ETH"): (3, pytest.approx(4 * 5 * 2 + 0.5 * 2 * 100), 1, pytest.approx(1)),
        (9, "OLD"): (1, 0.0, 0, None),
    }
