WITH RECURSIVE valid_runs AS (
  SELECT * FROM backtest_runs
  WHERE ticker IS NOT NULL AND ticker <> ''
    AND short_window < long_window
    AND short_window BETWEEN 5 AND 100 AND long_window BETWEEN 20 AND 250
    AND adx_threshold BETWEEN 0 AND 50
    AND initial_capital IS NOT NULL AND initial_capital BETWEEN 1000 AND 10000000
), base AS (
  SELECT r.run_id, r.ticker, b.date, b.high, b.low, b.close,
         r.short_window AS sw, r.long_window AS lw, r.adx_threshold AS thr, r.initial_capital AS cap,
         row_number() OVER w AS rn,
         lag(b.high) OVER w AS ph, lag(b.low) OVER w AS pl, lag(b.close) OVER w AS pc,
         CAST(b.close * 1152921504606846976.0 AS HUGEINT) AS k
  FROM valid_runs r JOIN stock_prices b ON b.ticker = r.ticker AND b.date >= r.start_date AND b.date < r.end_date
  WINDOW w AS (PARTITION BY r.run_id ORDER BY b.date)
), dm AS (
  SELECT run_id, rn,
         CASE WHEN pc IS NOT NULL THEN
           CASE WHEN round(high - ph, 6) > round(pl - low, 6) AND round(high - ph, 6) > 0 THEN high - ph ELSE 0.0 END
         END AS pdm,
         CASE WHEN pc IS NOT NULL THEN
           CASE WHEN round(pl - low, 6) > round(high - ph, 6) AND round(pl - low, 6) > 0 THEN pl - low ELSE 0.0 END
         END AS mdm
  FROM base
), dm_seeded AS (
  SELECT *, avg(pdm) OVER s AS pdm0, avg(mdm) OVER s AS mdm0
  FROM dm WINDOW s AS (PARTITION BY run_id ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), dm_smooth(run_id, rn, sp, sm) AS (
  SELECT run_id, rn, pdm0, mdm0 FROM dm_seeded WHERE rn = 15
  UNION ALL
  SELECT n.run_id, n.rn, (p.sp * 13 + n.pdm) / 14, (p.sm * 13 + n.mdm) / 14
  FROM dm_smooth p JOIN dm_seeded n ON n.run_id = p.run_id AND n.rn = p.rn + 1
), dx AS (
  SELECT run_id, rn, CASE WHEN sp + sm = 0 THEN 0.0 ELSE 100 * abs(sp - sm) / (sp + sm) END AS dx FROM dm_smooth
), dx_seeded AS (
  SELECT *, avg(dx) OVER (PARTITION BY run_id ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS dx0 FROM dx
), adx_smooth(run_id, rn, adx) AS (
  SELECT run_id, rn, dx0 FROM dx_seeded WHERE rn = 28
  UNION ALL
  SELECT n.run_id, n.rn, (p.adx * 13 + n.dx) / 14
  FROM adx_smooth p JOIN dx_seeded n ON n.run_id = p.run_id AND n.rn = p.rn + 1
), sums AS (
  SELECT b.*, a.adx,
         sum(k) OVER (PARTITION BY b.run_id ORDER BY b.date ROWS BETWEEN sw - 1 PRECEDING AND CURRENT ROW) AS s_short,
         sum(k) OVER (PARTITION BY b.run_id ORDER BY b.date ROWS BETWEEN lw - 1 PRECEDING AND CURRENT ROW) AS s_long
  FROM base b LEFT JOIN adx_smooth a ON a.run_id = b.run_id AND a.rn = b.rn
), signals AS (
  SELECT run_id, ticker, date, close, rn, adx, thr, cap,
         CAST(CASE WHEN rn > sw AND s_short * least(rn, lw) > s_long * least(rn, sw) THEN 1 ELSE 0 END AS INTEGER) AS signal
  FROM sums
), gated AS (
  SELECT *, CASE WHEN adx < thr THEN 0
                 ELSE CAST(signal - lag(signal) OVER (PARTITION BY run_id ORDER BY date) AS INTEGER) END AS gated_positions
  FROM signals
), ranked_replies AS (
  SELECT headline_id, reply,
         row_number() OVER (PARTITION BY headline_id ORDER BY attempt DESC, replied_at DESC, reply ASC NULLS LAST) AS rk
  FROM sentiment_replies
), chosen AS (
  SELECT headline_id, regexp_replace(reply, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM ranked_replies WHERE rk = 1
), labels AS (
  SELECT h.headline_id,
         CASE WHEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) IN ('Positive', 'Negative', 'Neutral')
              THEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) ELSE 'Neutral' END AS label
  FROM headlines h LEFT JOIN chosen c ON c.headline_id = h.headline_id
), daily AS (
  SELECT d.news_date, l.label
  FROM (SELECT news_date, min(headline_id) AS headline_id FROM headlines GROUP BY news_date) d
  LEFT JOIN labels l ON l.headline_id = d.headline_id
), orders AS (
  SELECT g.*, CAST(CASE WHEN g.gated_positions = 1 AND d.label = 'Negative' THEN 0 ELSE g.gated_positions END AS INTEGER) AS positions
  FROM gated g LEFT JOIN daily d ON d.news_date = g.date
), ledger AS (
  SELECT *,
         CASE WHEN NOT (rn = 1 AND positions IS NULL) THEN cap - sum(coalesce(positions, 0) * close) OVER run END AS cash,
         CASE WHEN NOT (rn = 1 AND positions IS NULL) THEN CAST(sum(coalesce(positions, 0)) OVER run AS BIGINT) END AS shares
  FROM orders
  WINDOW run AS (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), equity AS (
  SELECT *, cash + shares * close AS total_value FROM ledger
), with_returns AS (
  SELECT *, coalesce(total_value / nullif(lag(total_value) OVER (PARTITION BY run_id ORDER BY date), 0) - 1, 0.0) AS returns
  FROM equity
), grown AS (
  SELECT *, product(1 + returns) OVER (PARTITION BY run_id ORDER BY date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
  FROM with_returns
), dd AS (
  SELECT *, (growth - max(growth) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
            / max(growth) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown
  FROM grown
), kept AS (
  SELECT run_id, date, close, positions FROM orders
  WHERE positions IN (1, -1) AND NOT (positions = 1 AND close = 0)
), alternating AS (
  SELECT * FROM (
    SELECT *, lag(positions, 1, -1) OVER (PARTITION BY run_id ORDER BY date) AS previous FROM kept
  ) WHERE positions <> previous
), paired AS (
  SELECT run_id, positions, close AS entry_price, lead(close) OVER (PARTITION BY run_id ORDER BY date) AS exit_price,
         lead(date) OVER (PARTITION BY run_id ORDER BY date) AS exit_date
  FROM alternating
), trades AS (
  SELECT run_id, (exit_price - entry_price) / entry_price AS trade_return
  FROM paired WHERE positions = 1 AND exit_date IS NOT NULL
), series AS (
  SELECT run_id, any_value(ticker) AS ticker, any_value(cap) AS initial_capital,
         arg_max_null(total_value, date) AS final_portfolio_value,
         avg(returns) * 252 AS annualized_return, stddev_samp(returns) * sqrt(252) AS annualized_std_dev,
         min(drawdown) * 100 AS max_drawdown_pct
  FROM dd GROUP BY run_id
), trade_stats AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE trade_return > 0) AS wins,
         avg(trade_return) FILTER (WHERE trade_return > 0) AS avg_win,
         avg(trade_return) FILTER (WHERE trade_return < 0) AS avg_loss
  FROM trades GROUP BY run_id
)
SELECT s.run_id, s.ticker, coalesce(c.company_name, s.ticker) AS company_name,
       s.initial_capital, s.final_portfolio_value,
       (s.final_portfolio_value / s.initial_capital - 1) * 100 AS total_return_pct,
       s.annualized_return, s.annualized_std_dev,
       CASE WHEN s.annualized_std_dev = 0 THEN 0.0 ELSE s.annualized_return / s.annualized_std_dev END AS sharpe_ratio,
       s.max_drawdown_pct,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_trades,
       CASE WHEN coalesce(t.n, 0) = 0 THEN 0.0 ELSE CAST(t.wins AS DOUBLE) / t.n * 100 END AS win_rate_pct,
       CASE WHEN coalesce(t.n, 0) = 0 THEN 0.0
            WHEN t.avg_loss IS NULL THEN CAST('inf' AS DOUBLE)
            ELSE coalesce(t.avg_win, 0.0) / abs(t.avg_loss) END AS profit_loss_ratio
FROM series s
LEFT JOIN trade_stats t ON t.run_id = s.run_id
LEFT JOIN companies c ON c.ticker = s.ticker
