WITH audience AS (SELECT DISTINCT channel, username FROM msg WHERE username IS NOT NULL),
sizes AS (SELECT channel, count(*) AS n FROM audience GROUP BY channel),
pairs AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared
  FROM audience a JOIN audience b ON a.username = b.username AND a.channel < b.channel
  GROUP BY ALL)
SELECT channel_a, channel_b, shared, x.n, y.n, shared / (x.n + y.n - shared)
FROM pairs JOIN sizes x ON x.channel = channel_a JOIN sizes y ON y.channel = channel_b
