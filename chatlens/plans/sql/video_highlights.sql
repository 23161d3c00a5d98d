WITH said AS (
  SELECT DISTINCT video_id, channel, username, message, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM archive_chat
  WHERE message IS NOT NULL AND video_id IN (SELECT video_id FROM manifest)
    AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
pieces AS (
  SELECT video_id, username, make_timestamp((epoch_us(ts) // 12000000 + 1) * 12000000) AS window_end,
    unnest(string_split(message, ' ')) AS token
  FROM said WHERE ts IS NOT NULL),
moments AS (
  SELECT video_id, window_end, count(DISTINCT username) AS chatters, count(*) AS emotes
  FROM pieces JOIN dict d ON pieces.token = d.code GROUP BY ALL)
SELECT video_id, row_number() OVER best AS rank, window_end, chatters, emotes
FROM moments
WINDOW best AS (PARTITION BY video_id ORDER BY chatters DESC, emotes DESC, window_end)
QUALIFY rank <= 10
