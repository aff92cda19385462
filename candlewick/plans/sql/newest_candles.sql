-- The five newest stored candles over all symbols.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT symbol, window_start, close, vwap, trade_count FROM cc ORDER BY window_start DESC, symbol COLLATE C LIMIT 5
