WITH r AS (
  SELECT coin_id, price_date, close_price,
         MAX(close_price) OVER (PARTITION BY coin_id ORDER BY price_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
  FROM daily_prices)
SELECT coin_id, price_date, close_price, running_peak,
       CAST((close_price - running_peak) / NULLIF(running_peak, 0) * 100 AS DOUBLE) AS drawdown_pct
FROM r
