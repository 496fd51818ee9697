WITH r AS (
  SELECT coin_id,
         CAST((close_price - LAG(close_price) OVER w) / NULLIF(LAG(close_price) OVER w, 0) * 100 AS DOUBLE) AS ret,
         CAST(CAST(close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS a,
         CAST(CAST(MAX(close_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS pk
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)),
q AS (
  SELECT coin_id, ret,
         CASE WHEN pk <> 0 THEN sign((a - pk) * pk) * ((2 * abs((a - pk) * 10000) + abs(pk)) // (2 * abs(pk))) / 100.0 END AS dd
  FROM r),
s AS (
  SELECT c.name, AVG(q.ret) AS mean, MIN(q.dd) AS dd,
         CASE WHEN MIN(q.ret) = MAX(q.ret) AND COUNT(q.ret) > 1 THEN 0.0 ELSE STDDEV_SAMP(q.ret) END AS dev
  FROM q JOIN coins c ON c.coin_id = q.coin_id
  GROUP BY c.name)
SELECT name,
       ROUND(dev, 4) + 0.0 AS daily_volatility_pct,
       ROUND(dev * SQRT(365), 2) + 0.0 AS annualised_volatility_pct,
       ROUND(mean / NULLIF(dev, 0) * SQRT(365), 4) + 0.0 AS sharpe_ratio,
       dd + 0.0 AS max_drawdown_pct
FROM s
