SELECT p.coin_id, p.price_date, p.close_price, c.name, c.symbol
FROM daily_prices p JOIN coins c ON c.coin_id = p.coin_id
