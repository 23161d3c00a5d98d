SELECT topic_partition, topic_offset, CAST(pos AS INTEGER) AS pos, channel, ts,
  token AS emote_name, d.is_free
FROM tok JOIN dict d ON tok.token = d.code
