SELECT * FROM list_prices
