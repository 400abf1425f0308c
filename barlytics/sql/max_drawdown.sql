WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, max_drawdown_pct FROM summary
