series AS (
  SELECT ticker, 100000.0 AS initial_capital, arg_max_null(total_value, date) AS final_portfolio_value,
         avg(returns) * 252 AS annualized_return, stddev_samp(returns) * sqrt(252) AS annualized_std_dev,
         min(drawdown) * 100 AS max_drawdown_pct
  FROM dd GROUP BY ticker
),
trade_stats AS (
  SELECT ticker, count(*) AS n, count(*) FILTER (WHERE trade_return > 0) AS wins,
         avg(trade_return) FILTER (WHERE trade_return > 0) AS avg_win,
         avg(trade_return) FILTER (WHERE trade_return < 0) AS avg_loss
  FROM trades GROUP BY ticker
),
summary AS (
  SELECT s.ticker, s.initial_capital, s.final_portfolio_value,
         (s.final_portfolio_value / s.initial_capital - 1) * 100 AS total_return_pct,
         s.annualized_return, s.annualized_std_dev,
         CASE WHEN s.annualized_std_dev = 0 THEN 0.0 ELSE s.annualized_return / s.annualized_std_dev END AS sharpe_ratio,
         s.max_drawdown_pct,
         CAST(coalesce(t.n, 0) AS BIGINT) AS total_trades,
         CASE WHEN coalesce(t.n, 0) = 0 THEN 0.0 ELSE CAST(t.wins AS DOUBLE) / t.n * 100 END AS win_rate_pct,
         CASE WHEN coalesce(t.n, 0) = 0 THEN 0.0
              WHEN t.avg_loss IS NULL THEN CAST('inf' AS DOUBLE)
              ELSE coalesce(t.avg_win, 0.0) / abs(t.avg_loss) END AS profit_loss_ratio
  FROM series s LEFT JOIN trade_stats t ON t.ticker = s.ticker
)
