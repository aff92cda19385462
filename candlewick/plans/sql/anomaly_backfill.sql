-- Scored 5-minute windows sliding by 1 minute, with the flag.
WITH rec AS (
  SELECT "partition", "offset", value, try(decode(value)) AS txt FROM trade_records
), obj AS (
  SELECT *, coalesce(json_valid(txt), false) AND json_type(CASE WHEN json_valid(txt) THEN txt ELSE 'null' END) = 'OBJECT' AS is_obj
  FROM rec
), doc AS (
  SELECT *, CASE WHEN is_obj THEN txt ELSE '{}' END AS j FROM obj
), typ AS (
  SELECT *, coalesce(json_type(j, '$.trade_id'), 'NULL') AS t_trade_id, coalesce(json_type(j, '$.exchange'), 'NULL') AS t_exchange, coalesce(json_type(j, '$.symbol'), 'NULL') AS t_symbol, coalesce(json_type(j, '$.price'), 'NULL') AS t_price, coalesce(json_type(j, '$.quantity'), 'NULL') AS t_quantity, coalesce(json_type(j, '$.side'), 'NULL') AS t_side, coalesce(json_type(j, '$.trade_ts'), 'NULL') AS t_trade_ts, coalesce(json_type(j, '$.ingest_ts'), 'NULL') AS t_ingest_ts FROM doc
), val AS (
  SELECT *,
    CASE WHEN t_trade_id = 'VARCHAR' THEN json_extract_string(j, '$.trade_id') END AS trade_id,
    CASE WHEN t_exchange = 'VARCHAR' THEN json_extract_string(j, '$.exchange') END AS exchange,
    CASE WHEN t_symbol = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN t_price IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.price')::DOUBLE END AS price,
    CASE WHEN t_quantity IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.quantity')::DOUBLE END AS quantity,
    CASE WHEN t_side = 'VARCHAR' THEN json_extract_string(j, '$.side') END AS side,
    CASE WHEN t_trade_ts IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.trade_ts')::HUGEINT END AS ts_big,
    CASE WHEN t_ingest_ts IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.ingest_ts')::HUGEINT END AS ingest_big
  FROM typ
), chk AS (
  SELECT *, CASE
    WHEN value IS NULL OR NOT is_obj THEN 'undecodable'
    WHEN t_trade_id = 'NULL' OR t_exchange = 'NULL' OR t_symbol = 'NULL' OR t_price = 'NULL' OR t_quantity = 'NULL' OR t_side = 'NULL' OR t_trade_ts = 'NULL' OR t_ingest_ts = 'NULL' THEN 'missing_field'
    WHEN t_trade_id <> 'VARCHAR' OR t_exchange <> 'VARCHAR' OR t_symbol <> 'VARCHAR' OR t_side <> 'VARCHAR'
      OR t_price NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') OR t_quantity NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      OR t_trade_ts NOT IN ('UBIGINT', 'BIGINT') OR t_ingest_ts NOT IN ('UBIGINT', 'BIGINT')
      OR ingest_big > 9223372036854775807 OR ingest_big < -9223372036854775808 THEN 'bad_type'
    WHEN NOT isfinite(price) OR price <= 0 THEN 'bad_price'
    WHEN NOT isfinite(quantity) OR quantity < 0 THEN 'bad_quantity'
    WHEN side NOT IN ('BUY', 'SELL') THEN 'bad_side'
    WHEN ts_big < 0 OR ts_big > 253402300799999 THEN 'bad_time'
  END AS reason
  FROM val
), accepted AS (
  SELECT trade_id, exchange, upper(symbol) AS symbol, price, quantity, side,
         ts_big::BIGINT AS trade_ts, ingest_big::BIGINT AS ingest_ts, "partition", "offset",
         make_timestamp(ts_big::BIGINT * 1000) AS event_time
  FROM chk WHERE reason IS NULL
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, "partition", "offset") AS rn FROM accepted
  ) WHERE rn = 1
), win AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS ws FROM dedup, range(5) r(k)), g AS (
  SELECT symbol, ws, count(*) AS n, avg(price * quantity) AS mean, stddev_samp(price * quantity) AS stddev,
         max(price * quantity) AS value
  FROM win GROUP BY symbol, ws
), s AS (
  SELECT symbol, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, 'max_trade_notional' AS metric,
         value, mean, stddev, (value - mean) / nullif(stddev, 0) AS zscore
  FROM g WHERE n >= 20 AND stddev > 0
)
SELECT *, zscore >= 3.0 AS flagged FROM s
