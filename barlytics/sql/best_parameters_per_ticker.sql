WITH RECURSIVE
@adx_series,
@parameter_pairs,
sweep AS (
  SELECT s.ticker, CAST(s.sw AS INTEGER) AS short_window, CAST(s.lw AS INTEGER) AS long_window,
         CASE WHEN s.annualized_std_dev = 0 THEN 0.0 ELSE s.annualized_return / s.annualized_std_dev END AS sharpe_ratio,
         (s.final_portfolio_value / s.initial_capital - 1) * 100 AS total_return_pct
  FROM series s
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker
                               ORDER BY sharpe_ratio IS NULL, sharpe_ratio DESC, short_window, long_window) AS place
  FROM sweep
)
SELECT ticker, short_window, long_window, sharpe_ratio, total_return_pct FROM ranked WHERE place = 1
