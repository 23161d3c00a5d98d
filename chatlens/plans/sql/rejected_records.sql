SELECT topic_partition, topic_offset, received_at, value, reason FROM cls WHERE reason IS NOT NULL
