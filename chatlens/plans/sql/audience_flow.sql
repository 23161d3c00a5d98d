WITH once AS (
  SELECT channel, username, ts, min((received_at, topic_partition, topic_offset)) AS place
  FROM msg WHERE username IS NOT NULL GROUP BY channel, username, message, ts),
steps AS (
  SELECT username, channel, ts, lead(channel) OVER own AS next_channel, lead(ts) OVER own AS next_ts
  FROM once WINDOW own AS (PARTITION BY username ORDER BY ts, place))
SELECT channel, next_channel, count(*), count(DISTINCT username)
FROM steps WHERE channel <> next_channel AND next_ts <= ts + INTERVAL 30 MINUTE
GROUP BY channel, next_channel
