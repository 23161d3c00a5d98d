WITH cc AS (
  SELECT make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end, channel,
    count(*) FILTER (WHERE d.is_free) AS global_emotes,
    count(*) FILTER (WHERE NOT d.is_free) AS subscriber_emotes,
    count(d.is_free) AS total_emotes
  FROM tok LEFT JOIN dict d ON tok.token = d.code GROUP BY 1, 2),
lim AS (SELECT max(window_end) AS as_of FROM cc),
tot AS (
  SELECT substr(channel, 2) AS channel, sum(global_emotes)::BIGINT AS global_emotes,
    sum(subscriber_emotes)::BIGINT AS subscriber_emotes, sum(total_emotes)::BIGINT AS total_emotes
  FROM cc, lim
  WHERE window_end > as_of - INTERVAL 10 MINUTE AND window_end <= as_of
  GROUP BY channel)
SELECT CAST(row_number() OVER (ORDER BY total_emotes DESC, channel) AS INTEGER) AS rank, *
FROM tot ORDER BY total_emotes DESC, channel LIMIT 10
