WITH moved AS (
  SELECT coin_id, price_date,
         CAST(close_price AS DOUBLE) / LAG(CAST(close_price AS DOUBLE)) OVER w - 1 AS ret,
         LAG(CAST(market_cap AS DOUBLE)) OVER w AS weight
  FROM daily_prices
  WHERE close_price > 0 AND market_cap > 0
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
), grouped AS (
  SELECT NULL AS category, * FROM moved
  UNION ALL
  SELECT LOWER(REPLACE(category, ' ', '')), moved.* FROM moved JOIN coins USING (coin_id) WHERE REPLACE(category, ' ', '') <> ''
), daily AS (
  SELECT category, price_date, COUNT(*) AS n_assets, COALESCE(SUM(ret * weight) / SUM(weight), 0) AS mean
  FROM grouped
  GROUP BY ALL
)
SELECT category, price_date, n_assets, mean * 100 AS index_return_pct,
       100 * PRODUCT(1 + mean) OVER (PARTITION BY category ORDER BY price_date) AS index_level
FROM daily
