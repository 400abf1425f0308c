WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, annualized_return FROM summary
