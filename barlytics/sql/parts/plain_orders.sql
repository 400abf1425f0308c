units AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
         CAST(close * 1152921504606846976.0 AS HUGEINT) AS k
  FROM stock_prices
),
sums AS (
  SELECT *,
         sum(k) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS s_short,
         sum(k) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s_long
  FROM units
),
signals AS (
  SELECT ticker, date, close, rn,
         CAST(CASE WHEN rn > 40 AND s_short * least(rn, 100) > s_long * least(rn, 40) THEN 1 ELSE 0 END AS INTEGER) AS signal
  FROM sums
),
orders AS (
  SELECT *, CAST(signal - lag(signal) OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS positions
  FROM signals
)
