-- Newest 100 stored anomalies with a window start on 2025-03-03.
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
SELECT window_start, symbol, metric, value, mean, stddev, zscore FROM ca
WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-03 00:00:00+00' AND TIMESTAMPTZ '2025-03-04 00:00:00+00'
ORDER BY window_start DESC, symbol COLLATE C, metric COLLATE C LIMIT 100
