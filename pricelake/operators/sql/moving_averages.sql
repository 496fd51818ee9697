-- Partial-window means, rounded half away from zero in integer units of 1e-8.
WITH s AS (
  SELECT price_date, close_price,
         SUM(CAST(CAST(close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) OVER w7 AS t7, COUNT(close_price) OVER w7 AS n7,
         SUM(CAST(CAST(close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) OVER w30 AS t30, COUNT(close_price) OVER w30 AS n30
  FROM daily_prices
  WHERE coin_id = 'velqora'
  WINDOW w7 AS (ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT price_date, close_price,
       CASE WHEN n7 > 0 THEN sign(t7) * ((2 * abs(t7) + n7 * 1000000) // (2 * n7 * 1000000)) / 100.0 END AS ma_7day,
       CASE WHEN n30 > 0 THEN sign(t30) * ((2 * abs(t30) + n30 * 1000000) // (2 * n30 * 1000000)) / 100.0 END AS ma_30day
FROM s
