parsed AS (
  SELECT ticker, open, high, low, close, volume, batch_id, landed_at,
         CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?)?')
                   AND substr(bar_date, 1, 4) <> '0000'
                   AND (length(bar_date) = 10 OR (substr(bar_date, 12, 2) <= '23' AND substr(bar_date, 15, 2) <= '59'
                        AND substr(bar_date, 18, 2) <= '59'))
                   AND (length(bar_date) <= 19 OR (substr(bar_date, 21, 2) <= '23' AND substr(bar_date, 24, 2) <= '59'))
              THEN try_cast(substr(bar_date, 1, 10) AS DATE) END AS date
  FROM price_feed
),
valid AS (
  SELECT * FROM parsed
  WHERE date IS NOT NULL AND volume IS NOT NULL
    AND open IS NOT NULL AND NOT (lower(open::VARCHAR) LIKE '%nan%') AND high IS NOT NULL AND NOT (lower(high::VARCHAR) LIKE '%nan%')
    AND low IS NOT NULL AND NOT (lower(low::VARCHAR) LIKE '%nan%') AND close IS NOT NULL AND NOT (lower(close::VARCHAR) LIKE '%nan%')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY landed_at DESC, batch_id DESC, open, high, low, close, volume) AS rk
  FROM valid
)
