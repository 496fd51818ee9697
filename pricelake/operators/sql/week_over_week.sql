WITH r AS (
  SELECT coin_id, price_date, close_price,
         LAG(close_price, 7) OVER (PARTITION BY coin_id ORDER BY price_date) AS earlier
  FROM daily_prices),
q AS (
  SELECT *, CAST(CAST(close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS a, CAST(CAST(earlier AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS b FROM r)
SELECT c.name, q.price_date, q.close_price,
       CAST(ROUND(q.earlier, 2) AS DOUBLE) AS price_7days_ago,
       CASE WHEN b <> 0 THEN sign((a - b) * b) * ((2 * abs((a - b) * 10000) + abs(b)) // (2 * abs(b))) / 100.0 END AS wow_pct_change
FROM q JOIN coins c ON c.coin_id = q.coin_id
