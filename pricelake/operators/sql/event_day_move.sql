WITH s AS (SELECT price_date, close_price FROM daily_prices WHERE coin_id = 'velqora'),
j AS (
  SELECT e.event_name, e.event_date, o.close_price AS price_on_event, b.close_price AS price_day_before
  FROM market_events e
  JOIN s o ON o.price_date = e.event_date
  LEFT JOIN s b ON b.price_date = CAST(e.event_date - INTERVAL 1 DAY AS DATE)
  WHERE o.close_price IS NOT NULL),
q AS (SELECT *, CAST(CAST(price_on_event AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS x, CAST(CAST(price_day_before AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS y FROM j)
SELECT event_name, event_date, price_on_event, price_day_before,
       CASE WHEN y <> 0 THEN sign((x - y) * y) * ((2 * abs((x - y) * 10000) + abs(y)) // (2 * abs(y))) / 100.0 END AS single_day_drop_pct
FROM q
