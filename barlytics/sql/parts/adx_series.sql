base AS (
  SELECT ticker, date, high, low, close,
         row_number() OVER w AS rn,
         lag(high) OVER w AS ph, lag(low) OVER w AS pl, lag(close) OVER w AS pc,
         CAST(close * 1152921504606846976.0 AS HUGEINT) AS k
  FROM stock_prices
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
dm AS (
  SELECT ticker, rn,
         CASE WHEN pc IS NOT NULL THEN
           CASE WHEN round(high - ph, 6) > round(pl - low, 6) AND round(high - ph, 6) > 0 THEN high - ph ELSE 0.0 END
         END AS pdm,
         CASE WHEN pc IS NOT NULL THEN
           CASE WHEN round(pl - low, 6) > round(high - ph, 6) AND round(pl - low, 6) > 0 THEN pl - low ELSE 0.0 END
         END AS mdm
  FROM base
),
dm_seeded AS (
  SELECT *, avg(pdm) OVER s AS pdm0, avg(mdm) OVER s AS mdm0
  FROM dm WINDOW s AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
dm_smooth(ticker, rn, sp, sm) AS (
  SELECT ticker, rn, pdm0, mdm0 FROM dm_seeded WHERE rn = 15
  UNION ALL
  SELECT n.ticker, n.rn, (p.sp * 13 + n.pdm) / 14, (p.sm * 13 + n.mdm) / 14
  FROM dm_smooth p JOIN dm_seeded n ON n.ticker = p.ticker AND n.rn = p.rn + 1
),
dx AS (
  SELECT ticker, rn, CASE WHEN sp + sm = 0 THEN 0.0 ELSE 100 * abs(sp - sm) / (sp + sm) END AS dx FROM dm_smooth
),
dx_seeded AS (
  SELECT *, avg(dx) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS dx0 FROM dx
),
adx_smooth(ticker, rn, adx) AS (
  SELECT ticker, rn, dx0 FROM dx_seeded WHERE rn = 28
  UNION ALL
  SELECT n.ticker, n.rn, (p.adx * 13 + n.dx) / 14
  FROM adx_smooth p JOIN dx_seeded n ON n.ticker = p.ticker AND n.rn = p.rn + 1
)
