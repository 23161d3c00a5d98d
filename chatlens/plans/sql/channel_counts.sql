SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end, channel,
  count(*) FILTER (WHERE d.is_free) AS global_emotes,
  count(*) FILTER (WHERE NOT d.is_free) AS subscriber_emotes,
  count(d.is_free) AS total_emotes
FROM tok LEFT JOIN dict d ON tok.token = d.code
GROUP BY 1, 2
