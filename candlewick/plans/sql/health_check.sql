-- Stored candle and anomaly counts, healthy when a candle exists.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM candle_updates) WHERE rn = 1), f AS (SELECT * FROM anomaly_updates WHERE zscore >= 3.0),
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
SELECT (SELECT count(*) FROM cc)::BIGINT AS candles, (SELECT count(*) FROM ca)::BIGINT AS anomalies,
       (SELECT count(*) FROM cc) > 0 AS healthy
