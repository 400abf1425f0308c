WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, annualized_std_dev FROM summary
