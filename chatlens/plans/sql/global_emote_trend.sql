WITH per_msg AS (
  SELECT topic_partition, topic_offset,
    count(*) FILTER (WHERE d.is_free) AS free,
    count(*) FILTER (WHERE NOT d.is_free) AS paid
  FROM tok LEFT JOIN dict d ON tok.token = d.code
  GROUP BY topic_partition, topic_offset)
SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end,
  count(*) AS messages, count(DISTINCT channel) AS channels,
  sum(free)::BIGINT AS global_emotes, sum(paid)::BIGINT AS subscriber_emotes,
  sum(free + paid)::BIGINT AS total_emotes
FROM msg JOIN per_msg USING (topic_partition, topic_offset)
GROUP BY 1
