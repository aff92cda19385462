-- Percent change from open to close of every stored candle, and its direction.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1)
SELECT symbol, window_start,
       CASE WHEN open = 0 THEN 0.0 ELSE (close - open) / nullif(open, 0) * 100 END AS change_pct,
       CASE WHEN (CASE WHEN open = 0 THEN 0.0 ELSE (close - open) / nullif(open, 0) * 100 END) >= 0 THEN 'up' ELSE 'down' END AS direction
FROM cc
