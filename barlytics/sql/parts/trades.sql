kept AS (
  SELECT ticker, date, close, positions FROM orders
  WHERE positions IN (1, -1) AND NOT (positions = 1 AND close = 0)
),
alternating AS (
  SELECT * FROM (
    SELECT *, lag(positions, 1, -1) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM kept
  ) WHERE positions <> previous
),
paired AS (
  SELECT ticker, positions, date AS entry_date, close AS entry_price,
         lead(date) OVER (PARTITION BY ticker ORDER BY date) AS exit_date,
         lead(close) OVER (PARTITION BY ticker ORDER BY date) AS exit_price
  FROM alternating
),
trades AS (
  SELECT ticker, entry_date, exit_date, entry_price, exit_price,
         (exit_price - entry_price) / entry_price AS trade_return
  FROM paired WHERE positions = 1 AND exit_date IS NOT NULL
)
