-- Per symbol, the stored candle with the latest window start.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT symbol, window_start, open, high, low, close, volume, vwap, trade_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS r FROM cc)
WHERE r = 1 ORDER BY symbol COLLATE C
