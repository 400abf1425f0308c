WITH
@plain_orders
SELECT ticker, date, signal FROM signals
