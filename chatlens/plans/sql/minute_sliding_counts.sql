WITH tagged AS (
  SELECT tok.*, d.is_free, epoch_us(ts) // 12000000 AS k FROM tok LEFT JOIN dict d ON tok.token = d.code),
spread AS (
  SELECT channel, is_free, k - unnest(range(5)) AS start_k FROM tagged)
SELECT make_timestamp(start_k * 12000000) AS window_start,
  make_timestamp(start_k * 12000000 + 60000000) AS window_end, channel,
  count(*) FILTER (WHERE is_free) AS global_emotes,
  count(*) FILTER (WHERE NOT is_free) AS subscriber_emotes,
  count(is_free) AS total_emotes
FROM spread GROUP BY 1, 2, 3
