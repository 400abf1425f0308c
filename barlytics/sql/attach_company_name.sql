SELECT t.ticker, coalesce(c.company_name, t.ticker) AS company_name
FROM (SELECT DISTINCT ticker FROM stock_prices) t
LEFT JOIN companies c ON c.ticker = t.ticker
