SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end,
  token AS emote_name, count(*) AS count
FROM tok WHERE contains(token, 'Footy')
GROUP BY 1, 2
