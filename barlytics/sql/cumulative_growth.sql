WITH
@plain_orders,
@ledger
SELECT ticker, date, growth FROM dd
