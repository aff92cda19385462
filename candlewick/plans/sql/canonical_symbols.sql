-- Configured symbol spellings with their canonical BASE-QUOTE form.
WITH u AS (SELECT list_name, spec, replace(upper(spec), '/', '-') AS s FROM watch_symbols)
SELECT list_name, spec,
       CASE WHEN contains(s, '-') THEN s
            ELSE regexp_replace(s, '^(.+?)(USDT|USDC|USD|EUR|GBP|BTC|ETH)$', '\1-\2', 's') END AS canonical
FROM u
