WITH r AS (
  SELECT coin_id, price_date,
         CAST((close_price - LAG(close_price) OVER w) / NULLIF(LAG(close_price) OVER w, 0) * 100 AS DOUBLE) AS ret
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
)
SELECT a.coin_id AS coin_id_a, b.coin_id AS coin_id_b, COUNT(*) AS n_shared,
       CASE WHEN MIN(a.ret) < MAX(a.ret) AND MIN(b.ret) < MAX(b.ret) THEN CORR(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.price_date = b.price_date AND a.coin_id < b.coin_id
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
GROUP BY ALL
HAVING COUNT(*) >= 2
