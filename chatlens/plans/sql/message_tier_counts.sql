SELECT topic_partition, topic_offset, any_value(channel) AS channel, any_value(ts) AS ts,
  count(*) FILTER (WHERE d.is_free) AS free,
  count(*) FILTER (WHERE NOT d.is_free) AS paid
FROM tok LEFT JOIN dict d ON tok.token = d.code
GROUP BY topic_partition, topic_offset
