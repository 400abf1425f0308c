WITH RECURSIVE
@strategy_orders
SELECT ticker, date, adx, gated_positions AS positions FROM orders
