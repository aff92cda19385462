-- BTC-USD's newest 300 candles folded from the change feed, ascending.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT symbol, window_start, window_end, open, high, low, close, volume, buy_volume, sell_volume, vwap, trade_count
FROM (SELECT * FROM cc WHERE symbol = 'BTC-USD' ORDER BY window_start DESC LIMIT 300)
ORDER BY window_start
