-- The candle serving table after every staged upsert, updated_at from the last batch.
SELECT symbol, window_start, window_end, open, high, low, close, volume, buy_volume, sell_volume, vwap, trade_count,
       batch_time AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates)
WHERE rn = 1
