WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, final_portfolio_value, total_return_pct FROM summary
