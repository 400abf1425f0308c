ledger AS (
  SELECT *,
         CASE WHEN NOT (rn = 1 AND positions IS NULL)
              THEN 100000.0 - sum(coalesce(positions, 0) * close) OVER run END AS cash,
         CASE WHEN NOT (rn = 1 AND positions IS NULL)
              THEN CAST(sum(coalesce(positions, 0)) OVER run AS BIGINT) END AS shares
  FROM orders
  WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
equity AS (
  SELECT *, shares * close AS holdings_value, cash + shares * close AS total_value FROM ledger
),
with_returns AS (
  SELECT *,
         coalesce(total_value / nullif(lag(total_value) OVER (PARTITION BY ticker ORDER BY date), 0) - 1, 0.0) AS returns
  FROM equity
),
grown AS (
  SELECT *, product(1 + returns) OVER (PARTITION BY ticker ORDER BY date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
  FROM with_returns
),
drawn AS (
  SELECT *, max(growth) OVER (PARTITION BY ticker ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM grown
),
dd AS (
  SELECT *, (growth - peak) / peak AS drawdown FROM drawn
)
