WITH RECURSIVE
@strategy_orders,
@ledger
SELECT ticker, date, close, short_mavg, long_mavg, total_value FROM dd
