WITH
@plain_orders,
@ledger
SELECT ticker, date, positions, close, cash FROM dd
