WITH d AS (
  SELECT coin_id, close_price - LAG(close_price) OVER (PARTITION BY coin_id ORDER BY price_date) AS change
  FROM daily_prices)
SELECT c.name,
       COUNT(*) FILTER (WHERE d.change > 0) AS positive_days,
       COUNT(*) FILTER (WHERE d.change < 0) AS negative_days,
       ((2 * 1000 * COUNT(*) FILTER (WHERE d.change > 0) + COUNT(*)) // (2 * COUNT(*))) / 10.0 AS positive_day_pct
FROM d JOIN coins c ON c.coin_id = d.coin_id
WHERE d.change IS NOT NULL
GROUP BY c.name
