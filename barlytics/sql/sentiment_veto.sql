WITH RECURSIVE
@strategy_orders
SELECT ticker, date, headline_id, label, positions FROM orders
