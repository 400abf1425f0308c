WITH
@plain_orders,
@ledger
SELECT ticker, date, shares FROM dd
