WITH
@plain_orders,
@ledger,
@trades,
@summary
SELECT ticker, profit_loss_ratio FROM summary
