-- BTC-USD candles from 2025-03-03T06:00Z to 2025-03-03T18:00Z, ascending.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT window_start AS time, open, high, low, close FROM cc
WHERE symbol = 'BTC-USD' AND window_start BETWEEN TIMESTAMPTZ '2025-03-03 06:00:00+00' AND TIMESTAMPTZ '2025-03-03 18:00:00+00'
ORDER BY time
