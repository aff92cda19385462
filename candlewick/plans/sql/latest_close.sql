-- BTC-USD's close at the newest window of the whole candle table.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT close FROM cc WHERE symbol = 'BTC-USD' AND window_start = (SELECT max(window_start) FROM cc)
