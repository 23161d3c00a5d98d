SELECT topic_partition, topic_offset, received_at, channel, username, message, ts FROM msg
