WITH RECURSIVE
@adx_series,
@parameter_pairs
SELECT s.ticker, CAST(s.sw AS INTEGER) AS short_window, CAST(s.lw AS INTEGER) AS long_window,
       CASE WHEN s.annualized_std_dev = 0 THEN 0.0 ELSE s.annualized_return / s.annualized_std_dev END AS sharpe_ratio,
       (s.final_portfolio_value / s.initial_capital - 1) * 100 AS total_return_pct,
       s.max_drawdown_pct,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_trades,
       CASE WHEN coalesce(t.n, 0) = 0 THEN 0.0 ELSE CAST(t.wins AS DOUBLE) / t.n * 100 END AS win_rate_pct
FROM series s LEFT JOIN trade_stats t ON t.run_id = s.run_id
