WITH RECURSIVE
@strategy_orders
SELECT ticker, date, CASE WHEN positions = 1 THEN 'buy' ELSE 'sell' END AS side, short_mavg AS marker_value
FROM orders WHERE positions IN (1, -1)
