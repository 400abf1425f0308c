WITH RECURSIVE numbered AS (
  SELECT ticker, date, high, low, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS pc
  FROM stock_prices
), tr AS (
  SELECT ticker, date, rn,
         CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS x
  FROM numbered
), seed AS (
  SELECT ticker, rn, avg(x) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS s0, x
  FROM tr
), smooth(ticker, rn, s) AS (
  SELECT ticker, rn, s0 FROM seed WHERE rn = 15
  UNION ALL
  SELECT n.ticker, n.rn, (p.s * 13 + n.x) / 14
  FROM smooth p JOIN seed n ON n.ticker = p.ticker AND n.rn = p.rn + 1
)
SELECT t.ticker, t.date, s.s AS tr_smooth
FROM tr t LEFT JOIN smooth s ON s.ticker = t.ticker AND s.rn = t.rn
