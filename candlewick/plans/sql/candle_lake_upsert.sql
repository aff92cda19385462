-- The keyed lake table after applying every candle batch: newest version per key.
SELECT symbol, window_start, window_end, open, high, low, close, volume, buy_volume, sell_volume, vwap, trade_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn
  FROM candle_updates
) WHERE rn = 1
