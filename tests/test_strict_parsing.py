"""Text that is not one JSON object, odd elements among good trades, and the edge of the watermark."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlewick.functions import json as J
from candlewick.functions.symbols import canonical_symbol
from candlewick.operators.dedup import dedup_earliest_stream, dedup_within_watermark
from candlewick.operators.venues import frame_trades
from candlewick.streaming import jobs


@pytest.mark.parametrize("text, accepted", [
    ('{"a": 1}', True), (' {"a": 1} ', True), ('{"a": NaN}', True), ('{"a": -Infinity}', True), ("{}", True),
    ('{"a": 1} garbage', False), ('{"a": 1}{"a": 2}', False), ('{"a": 1},{"a": 2}', False), ("{'a': 1}", False),
    ('{"a": 1},null] closes the list early', False), ('{"a": 1},{}] closes the list early', False), ('{"a": 1}]', False), ("null", False), ("[]", False), ('[{"a": 1}]', False), ("5", False), ("", False), (None, False),
])
def test_only_one_whole_object_counts(spark, text, accepted):
    row = spark.createDataFrame([(text,)], "t string").select(J.is_object(J.parse_object(F.col("t"), ["a"])).alias("ok"))
    assert row.first().ok is accepted


def test_odd_element_leaves_the_good_trades_of_a_frame(spark):
    coinbase = {"trade_id": "7", "product_id": "BTC-USD", "price": "1.5", "size": "2", "side": "BUY", "time": "2025-03-03T00:00:00Z"}
    kraken = {"trade_id": 8, "symbol": "BTC/USD", "price": 1.5, "qty": 2, "side": "buy", "timestamp": "2025-03-03T00:00:00Z"}
    frames = [
        (1, "coinbase", json.dumps({"channel": "market_trades", "events": [{"trades": [coinbase, 5, coinbase]}]})),
        (2, "kraken", json.dumps({"channel": "trade", "data": [kraken, 5, kraken]})),
    ]
    table = spark.createDataFrame(frames, "frame_id long, venue string, frame string").withColumn(
        "received_at", F.lit("2025-03-03 00:00:01").cast("timestamp"))
    good = frame_trades(table).where("price = 1.5 AND quantity = 2 AND trade_ts IS NOT NULL")
    assert sorted((r.frame_id, r.trade_id) for r in good.collect()) == [
        (1, "coinbase:7"), (1, "coinbase:7"), (2, "kraken:8"), (2, "kraken:8")]


def test_symbol_ending_in_a_newline_is_not_split(spark):
    row = spark.createDataFrame([("BTCUSD\n",)], "s string").select(canonical_symbol("s").alias("s")).first()
    assert row.s == "BTCUSD\n"


@pytest.mark.parametrize("dedup", [dedup_within_watermark, dedup_earliest_stream])
def test_next_trigger_keeps_what_is_just_within_the_delay(spark, tmp_path, dedup):
    newest = datetime(2025, 3, 3, 12)
    schema = "trade_id string, ingest_ts long, partition int, offset long, event_time timestamp"
    late = [("kept", 2, 0, 2, newest - timedelta(seconds=15)),
            ("dropped", 3, 0, 3, newest - timedelta(seconds=15, milliseconds=1))]
    for rows in ([("first", 1, 0, 1, newest)], late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    writer = (dedup(stream).writeStream.format("parquet").option("path", f"{tmp_path}/out")
              .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True))
    jobs.start_query(spark, writer).awaitTermination()
    assert {r.trade_id for r in spark.read.parquet(f"{tmp_path}/out").collect()} == {"first", "kept"}


def fail(batch, batch_id):
    raise ValueError("made to fail by the test")


@pytest.mark.parametrize("wait", [jobs.await_all, jobs.run_until_any_ends])
def test_failing_stream_stops_the_others(spark, tmp_path, wait):
    rate = spark.readStream.format("rate").load()
    steady = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/a").start()
    failing = rate.writeStream.foreachBatch(fail).option("checkpointLocation", f"{tmp_path}/b").start()
    with pytest.raises(StreamingQueryException):
        wait([steady, failing])
    assert not steady.isActive


def test_failure_of_an_unrelated_stream_is_ignored(spark, tmp_path):
    rate = spark.readStream.format("rate").load()
    unrelated = rate.writeStream.foreachBatch(fail).option("checkpointLocation", f"{tmp_path}/a").start()
    with pytest.raises(StreamingQueryException):
        unrelated.awaitTermination()
    ending = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/b").trigger(availableNow=True).start()
    steady = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/c").start()
    jobs.run_until_any_ends([steady, ending])
    assert not steady.isActive and steady.exception() is None


def test_receipts_are_parsed_once(spark):
    from candlewick.operators.monitoring import receipt_latencies
    receipts = spark.createDataFrame([], "kind string, data string, received_at timestamp")
    plan = receipt_latencies(receipts)._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json") == 1
