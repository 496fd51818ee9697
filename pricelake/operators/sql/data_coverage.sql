SELECT c.name, COUNT(p.price_date) AS days_of_data, MIN(p.price_date) AS earliest_date,
       MAX(p.price_date) AS latest_date
FROM daily_prices p JOIN coins c ON c.coin_id = p.coin_id
GROUP BY c.name
