WITH p AS (
  SELECT 'week' AS period, CAST(DATE_TRUNC('week', price_date) AS DATE) AS period_start, * FROM daily_prices
  UNION ALL
  SELECT 'month', CAST(DATE_TRUNC('month', price_date) AS DATE), * FROM daily_prices
)
SELECT coin_id, period, period_start, COUNT(*) AS n_days,
       ARG_MIN(open_price, price_date) FILTER (open_price IS NOT NULL) AS open_price,
       MAX(high_price) AS high_price,
       MIN(low_price) AS low_price,
       ARG_MAX(close_price, price_date) FILTER (close_price IS NOT NULL) AS close_price,
       SUM(volume) AS volume,
       ARG_MAX(market_cap, price_date) FILTER (market_cap IS NOT NULL) AS market_cap
FROM p
GROUP BY ALL
