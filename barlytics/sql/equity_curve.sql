WITH
@plain_orders,
@ledger
SELECT ticker, date, cash, shares, holdings_value, total_value FROM dd
