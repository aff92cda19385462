"""Streams that feed streams, and the side output of late trades."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from candlewick.plans import trades, venues
from candlewick.schemas import  VENUE_FRAME
from candlewick.streaming import jobs

START = dt.datetime(2025, 3, 3, 10)
ONCE = {"availableNow": True}


def frame(number):
    """A made-up Kraken frame with two trades, one of them without a price in every fifth frame."""
    at = START + dt.timedelta(seconds=7 * number)
    trade = {"symbol": "BTC/USD", "side": "buy", "price": 100 + number, "qty": 1, "trade_id": 2 * number, "timestamp": at.isoformat() + "Z"}
    other = trade | {"trade_id": 2 * number + 1, "price": None if number % 5 == 0 else 99}
    return (number, "kraken", at + dt.timedelta(milliseconds=5), json.dumps({"channel": "trade", "data": [trade, other]}))


def write_frames(spark, path, numbers):
    spark.createDataFrame([frame(n) for n in numbers], VENUE_FRAME).coalesce(1).write.mode("append").parquet(path)


def frame_stream(spark, path):
    return spark.readStream.schema(VENUE_FRAME).option("maxFilesPerTrigger", 1).parquet(path)


def test_failing_follower_stops_the_publisher(spark, tmp_path):
    def fail(batch, batch_id):
        raise ValueError("made to fail by the test")

    rate = spark.readStream.format("rate").load()
    feeder = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/a").start()
    steady = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/b").start()
    failing = rate.writeStream.foreachBatch(fail).option("checkpointLocation", f"{tmp_path}/c").start()
    with pytest.raises(StreamingQueryException):
        jobs.run_to_end(feeder, [steady, failing])
    assert not feeder.isActive and not steady.isActive


def test_follower_that_ends_early_fails_the_job(spark, tmp_path):
    rate = spark.readStream.format("rate").load()
    feeder = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/a").start()
    ending = rate.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/b").trigger(availableNow=True).start()
    with pytest.raises(RuntimeError, match="ended before"):
        jobs.run_to_end(feeder, [ending])
    assert not feeder.isActive


def record(number, event_s):
    """A made-up trade record whose event time is ``event_s`` seconds after the start."""
    trade = dict(trade_id=f"x:{number}", exchange="x", symbol="A", price=1.0, quantity=1.0, side="BUY",
                 trade_ts=int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 + event_s * 1000), ingest_ts=1)
    return (None, json.dumps(trade).encode(), "t", 0, number, START, 0)
