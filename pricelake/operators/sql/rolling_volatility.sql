WITH r AS (
  SELECT coin_id, price_date,
         CAST((close_price - LAG(close_price) OVER w) / NULLIF(LAG(close_price) OVER w, 0) * 100 AS DOUBLE) AS ret
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
)
SELECT coin_id, price_date,
       CASE WHEN COUNT(ret) OVER w < 30 THEN NULL WHEN MIN(ret) OVER w = MAX(ret) OVER w THEN 0 ELSE STDDEV_SAMP(ret) OVER w END AS vol30
FROM r
WINDOW w AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
