WITH
@feed_winners
SELECT ticker, date, open, high, low, close, volume
FROM ranked r
WHERE rk = 1 AND NOT EXISTS (SELECT 1 FROM stock_prices s WHERE s.ticker = r.ticker AND s.date = r.date)
