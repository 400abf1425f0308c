WITH groups AS (
  SELECT ticker, start_date, end_date, short_window, long_window, adx_threshold, initial_capital,
         min(run_id) AS first_run_id, count(*) AS copies
  FROM backtest_runs
  GROUP BY ALL
  HAVING count(*) > 1
)
SELECT r.run_id, g.first_run_id, CAST(g.copies AS BIGINT) AS copies
FROM backtest_runs r
JOIN groups g
  ON r.ticker IS NOT DISTINCT FROM g.ticker AND r.start_date IS NOT DISTINCT FROM g.start_date
 AND r.end_date IS NOT DISTINCT FROM g.end_date AND r.short_window IS NOT DISTINCT FROM g.short_window
 AND r.long_window IS NOT DISTINCT FROM g.long_window AND r.adx_threshold IS NOT DISTINCT FROM g.adx_threshold
 AND r.initial_capital IS NOT DISTINCT FROM g.initial_capital
