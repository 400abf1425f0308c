SELECT ticker, max(date) AS latest_date
FROM stock_prices
GROUP BY ticker
