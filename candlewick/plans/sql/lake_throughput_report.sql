-- Ingest throughput of each lake table from its commit-log add actions.
WITH l AS (
  SELECT table_path, line FROM commit_log WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), a AS (
  SELECT table_path, json_extract(line, '$.add') AS add FROM l
  WHERE json_type(line, '$.add') = 'OBJECT'
), r AS (
  SELECT table_path,
         CASE WHEN json_type(add, '$.stats') = 'VARCHAR' AND json_valid(json_extract_string(add, '$.stats'))
                   AND json_type(json_extract_string(add, '$.stats'), '$.numRecords') IN ('UBIGINT', 'BIGINT')
              THEN json_extract(json_extract_string(add, '$.stats'), '$.numRecords')::BIGINT ELSE 0 END AS n,
         CASE WHEN json_type(add, '$.modificationTime') IN ('UBIGINT', 'BIGINT')
                   AND json_extract(add, '$.modificationTime')::BIGINT <> 0
              THEN json_extract(add, '$.modificationTime')::BIGINT END AS mt
  FROM a
), g AS (
  SELECT table_path, sum(n)::BIGINT AS total_records, count(mt)::BIGINT AS add_actions,
         min(mt) AS first_ms, max(mt) AS last_ms
  FROM r GROUP BY table_path
)
SELECT table_path, total_records, add_actions, first_ms, last_ms,
       round_even((last_ms - first_ms) / 1000.0, 3) AS span_seconds,
       CASE WHEN (last_ms - first_ms) > 0 THEN round_even(total_records / ((last_ms - first_ms) / 1000.0), 1) END AS records_per_sec,
       CASE WHEN (last_ms - first_ms) > 0 THEN round_even(add_actions / ((last_ms - first_ms) / 1000.0), 3) END AS adds_per_sec
FROM g
