WITH
@plain_orders
SELECT ticker, date, positions FROM orders
