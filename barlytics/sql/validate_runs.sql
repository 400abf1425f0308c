WITH checked AS (
  SELECT run_id,
         CASE
           WHEN ticker IS NULL OR ticker = '' THEN 'missing_ticker'
           WHEN short_window >= long_window THEN 'short_not_below_long'
           WHEN short_window < 5 OR short_window > 100 THEN 'short_window_out_of_range'
           WHEN long_window < 20 OR long_window > 250 THEN 'long_window_out_of_range'
           WHEN adx_threshold < 0 OR adx_threshold > 50 THEN 'adx_threshold_out_of_range'
           WHEN initial_capital IS NULL OR initial_capital < 1000 OR initial_capital > 10000000 THEN 'capital_out_of_range'
         END AS error
  FROM backtest_runs
)
SELECT run_id, error IS NULL AS valid, error FROM checked
