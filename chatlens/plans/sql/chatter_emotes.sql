WITH uses AS (
  SELECT m.username, d.is_free, tok.token, count(*) AS n
  FROM tok JOIN msg m USING (topic_partition, topic_offset) JOIN dict d ON tok.token = d.code
  GROUP BY ALL),
favourites AS (
  SELECT username, sum(n) FILTER (WHERE is_free) AS free, sum(n) FILTER (WHERE NOT is_free) AS paid,
    first(token ORDER BY n DESC, token) FILTER (WHERE is_free) AS top_free,
    first(token ORDER BY n DESC, token) FILTER (WHERE NOT is_free) AS top_paid
  FROM uses GROUP BY username),
chatters AS (
  SELECT username, count(*) AS messages, count(DISTINCT channel) AS channels
  FROM msg WHERE username IS NOT NULL GROUP BY username)
SELECT username, messages, channels, coalesce(free, 0), coalesce(paid, 0), top_free, top_paid
FROM chatters LEFT JOIN favourites USING (username)
