SELECT topic_partition, topic_offset, CAST(pos AS INTEGER) AS pos, channel, ts, token FROM tok
