WITH
@plain_orders,
@ledger
SELECT ticker, date, peak, drawdown FROM dd
