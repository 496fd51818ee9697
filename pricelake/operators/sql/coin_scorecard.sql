WITH r AS (
  SELECT coin_id, price_date, close_price,
         CAST(CAST(close_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS a,
         CAST(CAST(LAG(close_price) OVER w AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS b,
         close_price - LAG(close_price) OVER w AS change
  FROM daily_prices
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)),
q AS (
  SELECT *,
         CASE WHEN b <> 0 THEN sign((a - b) * b) * ((2 * abs((a - b) * 10000) + abs(b)) // (2 * abs(b))) END AS ret_h
  FROM r),
s AS (
  SELECT c.name, COUNT(q.price_date) AS days_of_data, MIN(q.price_date) AS earliest_date,
         MAX(q.price_date) AS latest_date, SUM(q.a) AS total, COUNT(q.a) AS n,
         MAX(q.ret_h) AS best_h, MIN(q.ret_h) AS worst_h,
         COUNT(*) FILTER (WHERE q.change > 0) AS up, COUNT(q.change) AS changes,
         COUNT(*) FILTER (WHERE q.ret_h <= -500) AS drops
  FROM q JOIN coins c ON c.coin_id = q.coin_id
  GROUP BY c.name)
SELECT name, days_of_data, earliest_date, latest_date,
       CASE WHEN n > 0 THEN sign(total) * ((2 * abs(total) + n * 1000000) // (2 * n * 1000000)) / 100.0 END AS avg_price,
       best_h / 100.0 AS best_day_pct, worst_h / 100.0 AS worst_day_pct,
       CASE WHEN changes > 0 THEN ((2 * 1000 * up + changes) // (2 * changes)) / 10.0 END AS positive_day_pct,
       drops AS days_dropped_5pct_or_more
FROM s
