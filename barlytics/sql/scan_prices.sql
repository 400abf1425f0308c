SELECT r.run_id, r.ticker, b.date, b.open, b.high, b.low, b.close, b.volume
FROM backtest_runs r
JOIN stock_prices b ON b.ticker = r.ticker AND b.date >= r.start_date AND b.date < r.end_date
WHERE r.ticker IS NOT NULL
