-- Stored anomalies whose window started within 24 hours before 2025-03-04T12:00:00Z.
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
SELECT count(*)::BIGINT AS anomalies FROM ca
WHERE window_start > TIMESTAMPTZ '2025-03-04 12:00:00+00' - INTERVAL 24 HOURS
