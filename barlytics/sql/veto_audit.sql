WITH RECURSIVE
@strategy_orders
SELECT ticker, date, close, headline_id, headline, reply FROM orders
WHERE gated_positions = 1 AND positions = 0
