WITH moved AS (
  SELECT coin_id, price_date,
         CAST(close_price AS DOUBLE) / LAG(CAST(close_price AS DOUBLE)) OVER w - 1 AS ret,
         LAG(CAST(market_cap AS DOUBLE)) OVER w AS weight
  FROM daily_prices
  WHERE close_price > 0 AND market_cap > 0
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
), market AS (
  SELECT price_date, 100 * COALESCE(SUM(ret * weight) / SUM(weight), 0) AS m FROM moved GROUP BY price_date
), returns AS (
  SELECT coin_id, price_date, CAST(close_price AS DOUBLE) AS price, LAG(CAST(close_price AS DOUBLE)) OVER w AS earlier
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
), points AS (
  SELECT e.*, coin_id, price_date >= event_date - 30 AS inside, m, 100 * (price - earlier) / earlier AS r
  FROM market_events e
  JOIN returns ON price_date BETWEEN event_date - 150 AND event_date + 30
  JOIN market USING (price_date)
  WHERE price IS NOT NULL AND earlier <> 0
), fits AS (
  SELECT event_id, coin_id, COUNT(*) AS n_estimation, REGR_SLOPE(r, m) AS beta, REGR_INTERCEPT(r, m) AS alpha
  FROM points
  WHERE NOT inside
  GROUP BY event_id, coin_id
  HAVING COUNT(*) > 2 AND MAX(m) - MIN(m) > 1e-9
), sums AS (
  SELECT event_id, event_name, event_type, event_date, coin_id, n_estimation, beta,
         COUNT(*) FILTER (WHERE inside) AS n_window,
         SUM(r - alpha - beta * m) FILTER (WHERE inside) AS abnormal_pct,
         SQRT(SUM((r - alpha - beta * m) ** 2 / (n_estimation - 2)) FILTER (WHERE NOT inside)) AS scatter
  FROM points JOIN fits USING (event_id, coin_id)
  GROUP BY ALL
)
SELECT event_id, event_name, event_type, event_date, coin_id, n_estimation, n_window, beta, abnormal_pct,
       CASE WHEN scatter >= 1e-9 THEN abnormal_pct / (scatter * SQRT(n_window)) END AS t_stat
FROM sums
WHERE n_window > 0
