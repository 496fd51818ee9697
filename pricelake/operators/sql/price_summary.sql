-- Means are rounded half away from zero in integer units of 1e-8.
WITH s AS (
  SELECT c.name,
         SUM(CAST(CAST(p.close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) AS total,
         COUNT(p.close_price) AS n,
         MAX(p.close_price) AS hi, MIN(p.close_price) AS lo
  FROM daily_prices p JOIN coins c ON c.coin_id = p.coin_id
  GROUP BY c.name)
SELECT name,
       CASE WHEN n > 0 THEN sign(total) * ((2 * abs(total) + n * 1000000) // (2 * n * 1000000)) / 100.0 END AS avg_price,
       CAST(ROUND(hi, 2) AS DOUBLE) AS highest_price,
       CAST(ROUND(lo, 2) AS DOUBLE) AS lowest_price
FROM s
