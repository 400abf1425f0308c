WITH RECURSIVE
@strategy_orders,
@ledger
SELECT ticker, date, close, positions, cash, shares, holdings_value, total_value, returns FROM dd
