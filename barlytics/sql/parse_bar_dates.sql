SELECT bar_date,
       CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?)?')
                 AND substr(bar_date, 1, 4) <> '0000'
                 AND (length(bar_date) = 10 OR (substr(bar_date, 12, 2) <= '23' AND substr(bar_date, 15, 2) <= '59'
                      AND substr(bar_date, 18, 2) <= '59'))
                 AND (length(bar_date) <= 19 OR (substr(bar_date, 21, 2) <= '23' AND substr(bar_date, 24, 2) <= '59'))
            THEN try_cast(substr(bar_date, 1, 10) AS DATE) END AS date
FROM (SELECT DISTINCT bar_date FROM price_feed)
