-- Turnover of each asset per UTC day in dollars, converted by way of BTC at the latest closes.
WITH candles AS (
  SELECT symbol, window_start, close, vwap, volume FROM candle_updates
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) = 1
), closes AS (
  SELECT symbol, window_start, close FROM candles WHERE isfinite(close) AND close > 0
), markets AS (
  SELECT symbol, split_part(symbol, '-', 1) AS asset, split_part(symbol, '-', 2) AS quote, window_start, vwap * volume AS traded,
         'BTC-USD' AS bridge, 'BTC-' || split_part(symbol, '-', 2) AS via
  FROM candles WHERE regexp_full_match(symbol, '[^-]+-[^-]+')
), priced AS (
  SELECT m.*, traded * CASE m.quote WHEN 'USD' THEN 1 WHEN 'BTC' THEN b.close ELSE b.close / q.close END AS dollars
  FROM markets AS m
  ASOF LEFT JOIN closes AS b ON m.bridge = b.symbol AND m.window_start >= b.window_start
  ASOF LEFT JOIN closes AS q ON m.via = q.symbol AND m.window_start >= q.window_start
), daily AS (
  SELECT window_start::DATE AS trade_date, asset, count(DISTINCT symbol) AS markets,
         coalesce(sum(dollars) FILTER (isfinite(dollars)), 0) AS turnover_usd,
         count(*) FILTER (dollars IS NULL OR NOT isfinite(dollars)) AS unconverted
  FROM priced GROUP BY ALL
)
SELECT *, turnover_usd / nullif(sum(turnover_usd) OVER (PARTITION BY trade_date), 0) AS share FROM daily
