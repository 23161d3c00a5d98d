WITH best AS (
  SELECT name, snapshot_at, arg_max({g: game}, (viewers, -stream_id)) AS game
  FROM named WHERE name IS NOT NULL GROUP BY 1, 2),
tagged AS (
  SELECT cc.*, (SELECT arg_max(b.game, b.snapshot_at).g FROM best b
                WHERE b.name = substr(cc.channel, 2) AND b.snapshot_at <= cc.window_end) AS game
  FROM cc)
SELECT game, count(*) AS windows, count(DISTINCT channel) AS channels,
  sum(global_emotes)::BIGINT AS global_emotes, sum(subscriber_emotes)::BIGINT AS subscriber_emotes,
  sum(total_emotes)::BIGINT AS total_emotes
FROM tagged GROUP BY game
