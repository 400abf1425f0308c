WITH
@plain_orders,
@trades
SELECT * FROM trades
