WITH daily AS (
  SELECT news_date, min(headline_id) AS headline_id FROM headlines GROUP BY news_date
)
SELECT b.ticker, b.date, d.headline_id, h.headline
FROM stock_prices b
LEFT JOIN daily d ON d.news_date = b.date
LEFT JOIN headlines h ON h.headline_id = d.headline_id
