WITH per_msg AS (
  SELECT topic_partition, topic_offset,
    count(d.is_free) AS emotes
  FROM tok LEFT JOIN dict d ON tok.token = d.code
  GROUP BY topic_partition, topic_offset),
w AS (
  SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end, received_at, emotes
  FROM msg JOIN per_msg USING (topic_partition, topic_offset))
SELECT window_end, count(*) AS messages,
  count(*) FILTER (WHERE received_at > window_end + INTERVAL 60 SECOND) AS late_messages,
  sum(emotes)::BIGINT AS emotes,
  coalesce(sum(emotes) FILTER (WHERE received_at > window_end + INTERVAL 60 SECOND), 0)::BIGINT AS late_emotes
FROM w GROUP BY window_end
