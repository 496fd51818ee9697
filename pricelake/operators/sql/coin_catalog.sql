SELECT coin_id, name, symbol, category FROM coins
