-- Distinct symbols with a stored candle, ascending by bytes.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT DISTINCT symbol FROM cc ORDER BY symbol COLLATE C
