WITH RECURSIVE
@strategy_orders
SELECT ticker, date, close, short_mavg, long_mavg, adx, signal, positions, headline FROM orders
