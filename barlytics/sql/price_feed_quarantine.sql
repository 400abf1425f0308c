WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?)?')
                   AND substr(bar_date, 1, 4) <> '0000'
                   AND (length(bar_date) = 10 OR (substr(bar_date, 12, 2) <= '23' AND substr(bar_date, 15, 2) <= '59'
                        AND substr(bar_date, 18, 2) <= '59'))
                   AND (length(bar_date) <= 19 OR (substr(bar_date, 21, 2) <= '23' AND substr(bar_date, 24, 2) <= '59'))
              THEN try_cast(substr(bar_date, 1, 10) AS DATE) END AS d
  FROM price_feed
)
SELECT ticker, bar_date, open, high, low, close, volume, batch_id, landed_at,
       CASE WHEN d IS NULL THEN 'bad_date'
            WHEN open IS NULL OR (lower(open::VARCHAR) LIKE '%nan%') OR high IS NULL OR (lower(high::VARCHAR) LIKE '%nan%') OR low IS NULL OR (lower(low::VARCHAR) LIKE '%nan%')
                 OR close IS NULL OR (lower(close::VARCHAR) LIKE '%nan%') THEN 'missing_price'
            WHEN volume IS NULL THEN 'missing_volume' END AS reason
FROM parsed
WHERE d IS NULL OR open IS NULL OR (lower(open::VARCHAR) LIKE '%nan%') OR high IS NULL OR (lower(high::VARCHAR) LIKE '%nan%') OR low IS NULL OR (lower(low::VARCHAR) LIKE '%nan%')
   OR close IS NULL OR (lower(close::VARCHAR) LIKE '%nan%') OR volume IS NULL
