-- Every version of a stored candle that was ever shown, with the span in which it was.
WITH versions AS (
  SELECT DISTINCT symbol, window_start, window_end, open, high, low, close, volume, buy_volume, sell_volume, vwap, trade_count,
         batch_id, batch_time AS valid_from
  FROM candle_updates
), spans AS (
  SELECT *, min(valid_from) OVER (PARTITION BY symbol, window_start ORDER BY batch_id
                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM versions
)
SELECT * FROM spans WHERE valid_to IS NULL OR valid_to > valid_from
