SELECT r.run_id, r.ticker, CAST(count(b.date) AS BIGINT) AS bar_count, max(b.date) AS last_date,
       coalesce(count(b.date) > 0 AND max(b.date) >= r.end_date - INTERVAL 1 DAY, false) AS complete
FROM backtest_runs r
LEFT JOIN stock_prices b ON b.ticker = r.ticker AND b.date >= r.start_date AND b.date < r.end_date
WHERE r.ticker IS NOT NULL
GROUP BY r.run_id, r.ticker, r.end_date
