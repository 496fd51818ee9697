WITH r AS (
  SELECT coin_id,
         CAST((close_price - LAG(close_price) OVER w) / NULLIF(LAG(close_price) OVER w, 0) * 100 AS DOUBLE) AS ret
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)),
s AS (
  SELECT c.name, AVG(r.ret) AS mean,
         CASE WHEN MIN(r.ret) = MAX(r.ret) AND COUNT(r.ret) > 1 THEN 0.0 ELSE STDDEV_SAMP(r.ret) END AS dev
  FROM r JOIN coins c ON c.coin_id = r.coin_id
  WHERE r.ret IS NOT NULL
  GROUP BY c.name)
SELECT name, ROUND(mean / NULLIF(dev, 0) * SQRT(365), 4) + 0.0 AS sharpe_ratio
FROM s
