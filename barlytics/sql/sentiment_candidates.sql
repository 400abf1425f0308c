WITH RECURSIVE
@strategy_orders
SELECT ticker, date, headline_id, headline FROM orders
WHERE gated_positions = 1 AND headline_id IS NOT NULL
