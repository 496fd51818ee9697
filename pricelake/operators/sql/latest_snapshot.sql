SELECT c.name, c.symbol, p.price_date, p.close_price
FROM daily_prices p JOIN coins c ON c.coin_id = p.coin_id
WHERE p.price_date = (SELECT MAX(price_date) FROM daily_prices)
