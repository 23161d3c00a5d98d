WITH per_msg AS (
  SELECT topic_partition, topic_offset,
    count(*) FILTER (WHERE d.is_free) AS free,
    count(*) FILTER (WHERE NOT d.is_free) AS paid
  FROM tok LEFT JOIN dict d ON tok.token = d.code
  GROUP BY topic_partition, topic_offset)
SELECT channel, count(*) AS messages, count(DISTINCT username) AS chatters,
  min(ts) AS first_ts, max(ts) AS last_ts,
  sum(free)::BIGINT AS global_emotes, sum(paid)::BIGINT AS subscriber_emotes
FROM msg JOIN per_msg USING (topic_partition, topic_offset)
GROUP BY channel
