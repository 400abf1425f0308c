WITH RECURSIVE
@strategy_orders,
@trades
SELECT * FROM trades
