WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, total_trades, win_rate_pct FROM summary
