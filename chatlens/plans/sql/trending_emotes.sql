WITH latest AS (SELECT max(time_bucket(INTERVAL 12 SECOND, ts) + INTERVAL 12 SECOND) AS as_of FROM msg),
used AS (
  SELECT kind, token, username, window_end > as_of - INTERVAL 10 MINUTE AS is_recent
  FROM (
    SELECT CASE WHEN d.is_free THEN 'free' ELSE 'paid' END AS kind, token, topic_partition, topic_offset
    FROM tok JOIN dict d ON tok.token = d.code
    UNION ALL SELECT 'topic', token, topic_partition, topic_offset FROM tok WHERE contains(token, 'Footy'))
  JOIN (SELECT *, time_bucket(INTERVAL 12 SECOND, ts) + INTERVAL 12 SECOND AS window_end FROM msg) USING (topic_partition, topic_offset),
    latest
  WHERE window_end > as_of - INTERVAL 20 MINUTE),
counts AS (
  SELECT kind, token, count(DISTINCT username) FILTER (WHERE is_recent) AS recent,
    count(DISTINCT username) FILTER (WHERE NOT is_recent) AS before
  FROM used GROUP BY kind, token)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY recent - before DESC, recent DESC, token) AS rank, token, recent, before
FROM counts WHERE recent > before QUALIFY rank <= 10
