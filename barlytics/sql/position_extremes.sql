WITH RECURSIVE
@strategy_orders,
@ledger
SELECT ticker, min(shares) AS min_shares, max(shares) AS max_shares FROM dd GROUP BY ticker
