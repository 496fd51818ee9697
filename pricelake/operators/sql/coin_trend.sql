WITH s AS (
  SELECT price_date, close_price,
         AVG(close_price) OVER w7 AS m7, COUNT(close_price) OVER w7 AS n7,
         AVG(close_price) OVER w30 AS m30, COUNT(close_price) OVER w30 AS n30
  FROM daily_prices
  WHERE coin_id = 'velqora' AND coin_id IN (SELECT coin_id FROM coins)
  WINDOW w7 AS (ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT price_date, close_price,
       CAST(CASE WHEN n7 = 7 THEN m7 END AS DOUBLE) AS ma7,
       CAST(CASE WHEN n30 = 30 THEN m30 END AS DOUBLE) AS ma30
FROM s
