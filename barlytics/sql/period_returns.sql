WITH
@plain_orders,
@ledger
SELECT ticker, date, total_value, returns FROM dd
