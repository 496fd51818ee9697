WITH a AS (SELECT DISTINCT coin_id FROM daily_prices),
j AS (
  SELECT a.coin_id, e.event_id, e.event_name, e.event_type, e.event_date,
         b.close_price AS price_30d_before, o.close_price AS price_on_event, f.close_price AS price_30d_after
  FROM a CROSS JOIN market_events e
  LEFT JOIN daily_prices b ON b.coin_id = a.coin_id AND b.price_date = CAST(e.event_date - INTERVAL 30 DAY AS DATE)
  LEFT JOIN daily_prices o ON o.coin_id = a.coin_id AND o.price_date = e.event_date
  LEFT JOIN daily_prices f ON f.coin_id = a.coin_id AND f.price_date = CAST(e.event_date + INTERVAL 30 DAY AS DATE)),
q AS (SELECT *, CAST(CAST(price_30d_after AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS x, CAST(CAST(price_30d_before AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS y FROM j)
SELECT coin_id, event_id, event_name, event_type, event_date, price_30d_before, price_on_event, price_30d_after,
       CASE WHEN y <> 0 THEN sign((x - y) * y) * ((2 * abs((x - y) * 10000) + abs(y)) // (2 * abs(y))) / 100.0 END AS pct_change_over_window
FROM q
