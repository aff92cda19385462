-- Every anomaly key ever flagged: newest flagged values, first detection time.
WITH f AS (SELECT * FROM anomaly_updates WHERE zscore >= 3.0)
SELECT symbol, window_start, window_end, metric, value, mean, stddev, zscore, detected_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start, metric ORDER BY batch_id DESC) AS rn,
         first_value(batch_time) OVER (PARTITION BY symbol, window_start, metric ORDER BY batch_id ASC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS detected_at
  FROM f
) WHERE rn = 1
