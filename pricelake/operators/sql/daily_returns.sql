SELECT coin_id, price_date, close_price,
       LAG(close_price) OVER w AS prev_close,
       CAST((close_price - LAG(close_price) OVER w) / NULLIF(LAG(close_price) OVER w, 0) * 100 AS DOUBLE) AS daily_return_pct
FROM daily_prices
WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
