-- Correlation of hourly log returns of each pair of symbols with at least three common hours.
WITH candles AS (
  SELECT * FROM candle_updates
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) = 1
), closes AS (
  SELECT symbol, date_trunc('hour', window_start) AS hour, arg_max(close, window_start) AS close
  FROM candles GROUP BY ALL
), returns AS (
  SELECT now.symbol, now.hour, ln(now.close / before.close) AS r
  FROM closes AS now JOIN closes AS before ON now.symbol = before.symbol AND now.hour = before.hour + INTERVAL 1 HOUR
  WHERE isfinite(now.close) AND now.close > 0 AND isfinite(before.close) AND before.close > 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12 THEN corr(a.r, b.r) END AS correlation
FROM returns AS a JOIN returns AS b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 3
