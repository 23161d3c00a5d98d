SELECT channel, username, message, ts,
  arg_min(topic_partition, (received_at, topic_partition, topic_offset)) AS topic_partition,
  arg_min(topic_offset, (received_at, topic_partition, topic_offset)) AS topic_offset,
  min(received_at) AS received_at, count(*) AS copies
FROM msg GROUP BY channel, username, message, ts
