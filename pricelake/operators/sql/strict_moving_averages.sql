WITH s AS (
  SELECT coin_id, price_date, close_price,
         AVG(close_price) OVER w7 AS m7, COUNT(close_price) OVER w7 AS n7,
         AVG(close_price) OVER w30 AS m30, COUNT(close_price) OVER w30 AS n30
  FROM daily_prices
  WINDOW w7 AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT s.coin_id, s.price_date, s.close_price, c.name, c.symbol,
       CAST(CASE WHEN n7 = 7 THEN m7 END AS DOUBLE) AS ma7,
       CAST(CASE WHEN n30 = 30 THEN m30 END AS DOUBLE) AS ma30
FROM s JOIN coins c ON c.coin_id = s.coin_id
