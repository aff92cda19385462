-- Overlapping or touching anomaly windows of a symbol as one incident, with the closes around it.
WITH flagged AS (
  SELECT symbol, window_start, metric, arg_max(window_end, batch_id) AS window_end, arg_max(zscore, batch_id) AS zscore,
         arg_min(batch_time, batch_id) AS detected_at
  FROM anomaly_updates WHERE zscore >= 3.0 GROUP BY ALL
), candles AS (
  SELECT symbol, window_start, arg_max(window_end, batch_id) AS window_end, arg_max(close, batch_id) AS close
  FROM candle_updates GROUP BY ALL
), reached AS (
  SELECT *, max(window_end) OVER (PARTITION BY symbol ORDER BY window_start, metric ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM flagged
), numbered AS (
  SELECT *, count(*) FILTER (reach IS NULL OR window_start > reach) OVER (PARTITION BY symbol ORDER BY window_start, metric) AS incident
  FROM reached
), incidents AS (
  SELECT symbol, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS anomalies,
         max(zscore) AS max_zscore, min(detected_at) AS detected_at
  FROM numbered GROUP BY symbol, incident
), priced AS (
  SELECT i.*,
    (SELECT arg_max(c.close, c.window_start) FROM candles AS c WHERE c.symbol = i.symbol
       AND c.window_end > i.started_at - INTERVAL 1 HOUR AND c.window_end <= i.started_at) AS price_before,
    (SELECT arg_max(c.close, c.window_start) FROM candles AS c WHERE c.symbol = i.symbol
       AND c.window_start >= i.ended_at AND c.window_start < i.ended_at + INTERVAL 1 HOUR) AS price_after
  FROM incidents AS i
)
SELECT *, CASE WHEN price_before <> 0 THEN (price_after - price_before) / price_before * 100 END AS move_pct FROM priced
