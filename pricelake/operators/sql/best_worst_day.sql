WITH r AS (
  SELECT coin_id,
         CAST(CAST(close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS a,
         CAST(CAST(LAG(close_price) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS b
  FROM daily_prices),
q AS (
  SELECT coin_id,
         CASE WHEN b <> 0 THEN sign((a - b) * b) * ((2 * abs((a - b) * 10000) + abs(b)) // (2 * abs(b))) / 100.0 END AS ret
  FROM r)
SELECT c.name, MAX(q.ret) AS best_day_pct, MIN(q.ret) AS worst_day_pct
FROM q JOIN coins c ON c.coin_id = q.coin_id
WHERE q.ret IS NOT NULL
GROUP BY c.name
