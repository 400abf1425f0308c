SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       min(low) AS lowest_low, max(high) AS highest_high
FROM stock_prices
GROUP BY ticker
