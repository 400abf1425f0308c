WITH RECURSIVE
@strategy_orders,
@ledger,
@trades,
@summary
SELECT ticker, initial_capital, final_portfolio_value, total_return_pct, annualized_return,
       annualized_std_dev, sharpe_ratio, max_drawdown_pct, total_trades, win_rate_pct, profit_loss_ratio
FROM summary
