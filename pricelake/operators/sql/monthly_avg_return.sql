WITH r AS (
  SELECT coin_id, price_date,
         (close_price - LAG(close_price) OVER w) / NULLIF(LAG(close_price) OVER w, 0) * 100 AS ret
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date))
SELECT c.name, strftime(r.price_date, '%Y-%m') AS month, ROUND(AVG(r.ret), 2) + 0.0 AS avg_monthly_return_pct
FROM r JOIN coins c ON c.coin_id = r.coin_id
GROUP BY c.name, strftime(r.price_date, '%Y-%m')
