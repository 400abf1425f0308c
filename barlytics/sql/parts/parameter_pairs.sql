pairs AS (
  SELECT * FROM (VALUES (5, 20), (5, 50), (5, 100), (5, 150), (5, 200), (5, 250), (10, 20), (10, 50), (10, 100), (10, 150), (10, 200), (10, 250), (20, 50), (20, 100), (20, 150), (20, 200), (20, 250), (40, 50), (40, 100), (40, 150), (40, 200), (40, 250), (60, 100), (60, 150), (60, 200), (60, 250), (100, 150), (100, 200), (100, 250)) AS g(sw, lw)
),
expanded AS (
  SELECT b.ticker || '|' || p.sw || '|' || p.lw AS run_id, b.ticker, b.date, b.close, b.rn, b.k, a.adx,
         p.sw, p.lw, 25 AS thr, 100000.0 AS cap
  FROM base b LEFT JOIN adx_smooth a ON a.ticker = b.ticker AND a.rn = b.rn CROSS JOIN pairs p
),
sums AS (
  SELECT *,
         sum(k) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN sw - 1 PRECEDING AND CURRENT ROW) AS s_short,
         sum(k) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN lw - 1 PRECEDING AND CURRENT ROW) AS s_long
  FROM expanded
),
signals AS (
  SELECT run_id, ticker, sw, lw, date, close, rn, adx, thr, cap,
         CAST(CASE WHEN rn > sw AND s_short * least(rn, lw) > s_long * least(rn, sw) THEN 1 ELSE 0 END AS INTEGER) AS signal
  FROM sums
),
gated AS (
  SELECT *, CASE WHEN adx < thr THEN 0
                 ELSE CAST(signal - lag(signal) OVER (PARTITION BY run_id ORDER BY date) AS INTEGER) END AS gated_positions
  FROM signals
),
ranked_replies AS (
  SELECT headline_id, reply,
         row_number() OVER (PARTITION BY headline_id ORDER BY attempt DESC, replied_at DESC, reply ASC NULLS LAST) AS rk
  FROM sentiment_replies
),
chosen AS (
  SELECT headline_id, regexp_replace(reply, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM ranked_replies WHERE rk = 1
),
labels AS (
  SELECT h.headline_id,
         CASE WHEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) IN ('Positive', 'Negative', 'Neutral')
              THEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) ELSE 'Neutral' END AS label
  FROM headlines h LEFT JOIN chosen c ON c.headline_id = h.headline_id
),
daily AS (
  SELECT d.news_date, l.label
  FROM (SELECT news_date, min(headline_id) AS headline_id FROM headlines GROUP BY news_date) d
  LEFT JOIN labels l ON l.headline_id = d.headline_id
),
orders AS (
  SELECT g.*, CAST(CASE WHEN g.gated_positions = 1 AND d.label = 'Negative' THEN 0 ELSE g.gated_positions END AS INTEGER) AS positions
  FROM gated g LEFT JOIN daily d ON d.news_date = g.date
),
ledger AS (
  SELECT *,
         CASE WHEN NOT (rn = 1 AND positions IS NULL) THEN cap - sum(coalesce(positions, 0) * close) OVER run END AS cash,
         CASE WHEN NOT (rn = 1 AND positions IS NULL) THEN CAST(sum(coalesce(positions, 0)) OVER run AS BIGINT) END AS shares
  FROM orders
  WINDOW run AS (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
equity AS (
  SELECT *, cash + shares * close AS total_value FROM ledger
),
with_returns AS (
  SELECT *, coalesce(total_value / nullif(lag(total_value) OVER (PARTITION BY run_id ORDER BY date), 0) - 1, 0.0) AS returns
  FROM equity
),
grown AS (
  SELECT *, product(1 + returns) OVER (PARTITION BY run_id ORDER BY date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
  FROM with_returns
),
dd AS (
  SELECT *, (growth - max(growth) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
            / max(growth) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown
  FROM grown
),
kept AS (
  SELECT run_id, date, close, positions FROM orders
  WHERE positions IN (1, -1) AND NOT (positions = 1 AND close = 0)
),
alternating AS (
  SELECT * FROM (
    SELECT *, lag(positions, 1, -1) OVER (PARTITION BY run_id ORDER BY date) AS previous FROM kept
  ) WHERE positions <> previous
),
paired AS (
  SELECT run_id, positions, close AS entry_price, lead(close) OVER (PARTITION BY run_id ORDER BY date) AS exit_price,
         lead(date) OVER (PARTITION BY run_id ORDER BY date) AS exit_date
  FROM alternating
),
trades AS (
  SELECT run_id, (exit_price - entry_price) / entry_price AS trade_return
  FROM paired WHERE positions = 1 AND exit_date IS NOT NULL
),
series AS (
  SELECT run_id, any_value(ticker) AS ticker, any_value(sw) AS sw, any_value(lw) AS lw, any_value(cap) AS initial_capital,
         arg_max_null(total_value, date) AS final_portfolio_value,
         avg(returns) * 252 AS annualized_return, stddev_samp(returns) * sqrt(252) AS annualized_std_dev,
         min(drawdown) * 100 AS max_drawdown_pct
  FROM dd GROUP BY run_id
),
trade_stats AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE trade_return > 0) AS wins,
         avg(trade_return) FILTER (WHERE trade_return > 0) AS avg_win,
         avg(trade_return) FILTER (WHERE trade_return < 0) AS avg_loss
  FROM trades GROUP BY run_id
)
