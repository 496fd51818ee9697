WITH r AS (
  SELECT coin_id, price_date, close_price,
         ROW_NUMBER() OVER (PARTITION BY coin_id ORDER BY price_date DESC) AS rn,
         LEAD(close_price) OVER (PARTITION BY coin_id ORDER BY price_date DESC) AS earlier
  FROM daily_prices)
SELECT r.coin_id, c.name, c.symbol, r.price_date, r.close_price,
       CAST((r.close_price - r.earlier) / NULLIF(r.earlier, 0) * 100 AS DOUBLE) AS change_pct
FROM r JOIN coins c ON c.coin_id = r.coin_id
WHERE r.rn = 1
