WITH RECURSIVE
@strategy_orders,
@ledger,
@trades,
@summary
SELECT CAST(row_number() OVER (ORDER BY sharpe_ratio DESC, ticker ASC) AS INTEGER) AS place, ticker, sharpe_ratio, total_return_pct
FROM summary WHERE sharpe_ratio IS NOT NULL
ORDER BY sharpe_ratio DESC, ticker ASC LIMIT 20
