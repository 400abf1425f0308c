WITH parsed AS (
  SELECT ticker, open, high, low, close, volume, batch_id, landed_at,
         CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?)?')
                   AND substr(bar_date, 1, 4) <> '0000'
                   AND (length(bar_date) = 10 OR (substr(bar_date, 12, 2) <= '23' AND substr(bar_date, 15, 2) <= '59'
                        AND substr(bar_date, 18, 2) <= '59'))
                   AND (length(bar_date) <= 19 OR (substr(bar_date, 21, 2) <= '23' AND substr(bar_date, 24, 2) <= '59'))
              THEN try_cast(substr(bar_date, 1, 10) AS DATE) END AS date
  FROM price_feed
)
SELECT ticker, date, CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END AS open, CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END AS high, CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END AS low, CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END AS close, volume, batch_id, landed_at
FROM parsed WHERE date IS NOT NULL
