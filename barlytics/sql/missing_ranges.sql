WITH coverage AS (
  SELECT r.run_id, r.ticker, r.start_date, r.end_date,
         coalesce(count(b.date) > 0 AND max(b.date) >= r.end_date - INTERVAL 1 DAY, false) AS complete
  FROM backtest_runs r
  LEFT JOIN stock_prices b ON b.ticker = r.ticker AND b.date >= r.start_date AND b.date < r.end_date
  WHERE r.ticker IS NOT NULL
  GROUP BY r.run_id, r.ticker, r.start_date, r.end_date
), latest AS (
  SELECT ticker, max(date) AS latest_date FROM stock_prices GROUP BY ticker
)
SELECT c.run_id, c.ticker,
       CAST(coalesce(l.latest_date + INTERVAL 1 DAY, c.start_date) AS DATE) AS fetch_start,
       c.end_date AS fetch_end
FROM coverage c LEFT JOIN latest l ON l.ticker = c.ticker
WHERE NOT c.complete
