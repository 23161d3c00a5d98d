-- The three 12-second rollups over valid messages and the dictionary (DuckDB).
cc AS (
  SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end, channel,
    count(*) FILTER (WHERE d.is_free) AS global_emotes,
    count(*) FILTER (WHERE NOT d.is_free) AS subscriber_emotes,
    count(d.is_free) AS total_emotes
  FROM tok LEFT JOIN dict d ON tok.token = d.code GROUP BY 1, 2),
ec AS (
  SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end, channel,
    token AS emote_name, d.is_free, count(*) AS count
  FROM tok JOIN dict d ON tok.token = d.code GROUP BY 1, 2, 3, 4),
tc AS (
  SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end,
    token AS emote_name, count(*) AS count
  FROM tok WHERE contains(token, 'Footy') GROUP BY 1, 2),
