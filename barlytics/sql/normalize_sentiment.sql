WITH replies AS (
  SELECT DISTINCT reply FROM sentiment_replies
), stripped AS (
  SELECT reply,
         regexp_replace(reply, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
  FROM replies
), capitalized AS (
  SELECT reply, upper(substr(s, 1, 1)) || lower(substr(s, 2)) AS word FROM stripped
)
SELECT reply, CASE WHEN word IN ('Positive', 'Negative', 'Neutral') THEN word ELSE 'Neutral' END AS label
FROM capitalized
