WITH counting AS (
  SELECT coin_id, price_date, close_price, CAST(close_price AS DOUBLE) AS price,
         ROW_NUMBER() OVER w AS nr,
         LEAD(CAST(close_price AS DOUBLE)) OVER w AS following,
         30 * SUM(close_price) OVER (w ROWS 6 PRECEDING) > 7 * SUM(close_price) OVER (w ROWS 29 PRECEDING) AS above
  FROM daily_prices
  WHERE close_price > 0
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
), steps AS (
  SELECT *, above AND LAG(above) OVER (PARTITION BY coin_id ORDER BY price_date) IS NOT TRUE AS bought
  FROM counting
  WHERE nr >= 30
)
SELECT coin_id, MIN(price_date) AS first_date, MAX(price_date) AS last_date,
       COUNT(*) FILTER (WHERE bought AND following IS NOT NULL) AS n_trades,
       COUNT(*) FILTER (WHERE above AND following IS NOT NULL) AS n_held,
       100 * (COALESCE(PRODUCT(following / price) FILTER (WHERE above AND following IS NOT NULL), 1) - 1) AS strategy_return_pct,
       100 * (ARG_MAX(price, price_date) / ARG_MIN(price, price_date) - 1) AS hold_return_pct
FROM steps
GROUP BY coin_id
HAVING COUNT(*) > 1
