WITH ranked AS (
  SELECT headline_id, reply,
         row_number() OVER (PARTITION BY headline_id
                            ORDER BY attempt DESC, replied_at DESC, reply ASC NULLS LAST) AS rk
  FROM sentiment_replies
), chosen AS (
  SELECT headline_id, reply,
         regexp_replace(reply, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
  FROM ranked WHERE rk = 1
)
SELECT h.headline_id,
       CASE WHEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) IN ('Positive', 'Negative', 'Neutral')
            THEN upper(substr(c.s, 1, 1)) || lower(substr(c.s, 2)) ELSE 'Neutral' END AS label
FROM headlines h LEFT JOIN chosen c ON c.headline_id = h.headline_id
