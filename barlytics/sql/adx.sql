WITH RECURSIVE
@strategy_orders
SELECT ticker, date, adx FROM orders
