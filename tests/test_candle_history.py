"""The history of the candle table against a plain replay of its batches."""

import datetime as dt
import random

from candlewick.operators.history import STRETCH_BATCHES, candle_history, candles_known_at
from candlewick.schemas import CANDLE
from candlewick.sources.stored import current_candles_from
from tests.compare import assert_rows_equal

START = dt.datetime(2025, 3, 3)


def test_each_moment_shows_the_highest_batch_written_by_then(spark):
    rng = random.Random(2)
    rows = []  # made-up versions; batch times are out of order and some batches are replayed
    for symbol in ("A", "a"):
        for batch in rng.sample(range(4 * STRETCH_BATCHES), 40):
            values = [float(rng.randrange(5)) for _ in range(8)]
            rows.append((symbol, START, START + dt.timedelta(minutes=1), *values, 1, batch, START + dt.timedelta(minutes=rng.randrange(60))))
    names = [*CANDLE.fieldNames(), "batch_id", "batch_time"]
    updates = spark.createDataFrame(rows + rows[::3], f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in CANDLE)}, batch_id long, batch_time timestamp")
    assert updates.columns == names
    history = candle_history(updates).checkpoint()
    for minute in range(-1, 62, 3):
        moment = START + dt.timedelta(minutes=minute)
        shown = {}
        for row in sorted(rows, key=lambda r: r[-2]):
            if row[-1] <= moment:
                shown[row[0]] = row[:-2]
        assert_rows_equal(candles_known_at(history, moment).collect(), [*shown.values()])
    assert_rows_equal(history.where("valid_to IS NULL").select(*CANDLE.fieldNames()).collect(), current_candles_from(updates).collect())
