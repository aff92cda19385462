-- The anomaly serving table: first detection time, last update time.
WITH f AS (SELECT * FROM anomaly_updates WHERE zscore >= 3.0),
ca AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start, metric ORDER BY batch_id DESC) AS rn,
           first_value(batch_time) OVER (PARTITION BY symbol, window_start, metric ORDER BY batch_id ASC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS detected_at,
           last_value(batch_time) OVER (PARTITION BY symbol, window_start, metric ORDER BY batch_id ASC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS updated_at
    FROM f
  ) WHERE rn = 1
)
SELECT symbol, window_start, window_end, metric, value, mean, stddev, zscore, detected_at, updated_at FROM ca
