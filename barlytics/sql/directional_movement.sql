WITH prev AS (
  SELECT ticker, date, high, low, close,
         lag(high) OVER w AS ph, lag(low) OVER w AS pl, lag(close) OVER w AS pc
  FROM stock_prices
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date,
       CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
       CASE WHEN pc IS NOT NULL THEN
         CASE WHEN round(high - ph, 6) > round(pl - low, 6) AND round(high - ph, 6) > 0 THEN high - ph ELSE 0.0 END
       END AS plus_dm,
       CASE WHEN pc IS NOT NULL THEN
         CASE WHEN round(pl - low, 6) > round(high - ph, 6) AND round(pl - low, 6) > 0 THEN pl - low ELSE 0.0 END
       END AS minus_dm
FROM prev
