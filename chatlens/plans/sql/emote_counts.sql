SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end, channel,
  token AS emote_name, d.is_free, count(*) AS count
FROM tok JOIN dict d ON tok.token = d.code
GROUP BY 1, 2, 3, 4
