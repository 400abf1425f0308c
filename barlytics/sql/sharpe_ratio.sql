WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, sharpe_ratio FROM summary
