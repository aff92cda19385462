-- Each stored candle with its symbol's figures over the 24 hours up to it.
WITH candles AS (
  SELECT * FROM candle_updates
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) = 1
), covered AS (
  SELECT symbol, window_start, close AS last, first_value(open) OVER day AS open_24h, max(high) OVER day AS high_24h,
         min(low) OVER day AS low_24h, sum(volume) OVER day AS volume_24h, sum(vwap * volume) OVER day AS traded,
         sum(trade_count) OVER day AS trades_24h
  FROM candles
  WINDOW day AS (PARTITION BY symbol ORDER BY window_start
                 RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW)
)
SELECT symbol, window_start, last, open_24h, coalesce((last - open_24h) / nullif(open_24h, 0) * 100, 0) AS change_pct,
       high_24h, low_24h, volume_24h, coalesce(traded / nullif(volume_24h, 0), last) AS vwap_24h, trades_24h
FROM covered
