SELECT ticker, date, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS short_mavg,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS long_mavg
FROM stock_prices
