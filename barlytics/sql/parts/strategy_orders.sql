@adx_series,
sums AS (
  SELECT b.*, a.adx,
         sum(k) OVER (PARTITION BY b.ticker ORDER BY b.date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS s_short,
         sum(k) OVER (PARTITION BY b.ticker ORDER BY b.date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s_long,
         avg(close) OVER (PARTITION BY b.ticker ORDER BY b.date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS short_mavg,
         avg(close) OVER (PARTITION BY b.ticker ORDER BY b.date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS long_mavg
  FROM base b LEFT JOIN adx_smooth a ON a.ticker = b.ticker AND a.rn = b.rn
),
signals AS (
  SELECT ticker, date, close, rn, adx, short_mavg, long_mavg,
         CAST(CASE WHEN rn > 40 AND s_short * least(rn, 100) > s_long * least(rn, 40) THEN 1 ELSE 0 END AS INTEGER) AS signal
  FROM sums
),
crossed AS (
  SELECT *, CAST(signal - lag(signal) OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS crossover_positions
  FROM signals
),
gated AS (
  SELECT *, CASE WHEN adx < 25 THEN 0 ELSE crossover_positions END AS gated_positions FROM crossed
),
ranked_replies AS (
  SELECT headline_id, reply,
         row_number() OVER (PARTITION BY headline_id ORDER BY attempt DESC, replied_at DESC, reply ASC NULLS LAST) AS rk
  FROM sentiment_replies
),
chosen AS (
  SELECT headline_id, reply, regexp_replace(reply, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM ranked_replies WHERE rk = 1
),
labels AS (
  SELECT h.headline_id, c.reply,
         CASE WHEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) IN ('Positive', 'Negative', 'Neutral')
              THEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) ELSE 'Neutral' END AS label
  FROM headlines h LEFT JOIN chosen c ON c.headline_id = h.headline_id
),
daily AS (
  SELECT d.news_date, d.headline_id, h.headline, l.label, l.reply
  FROM (SELECT news_date, min(headline_id) AS headline_id FROM headlines GROUP BY news_date) d
  JOIN headlines h ON h.headline_id = d.headline_id
  LEFT JOIN labels l ON l.headline_id = d.headline_id
),
orders AS (
  SELECT g.*, d.headline_id, d.headline, d.label, d.reply,
         CAST(CASE WHEN g.gated_positions = 1 AND d.label = 'Negative' THEN 0 ELSE g.gated_positions END AS INTEGER) AS positions
  FROM gated g LEFT JOIN daily d ON d.news_date = g.date
)
