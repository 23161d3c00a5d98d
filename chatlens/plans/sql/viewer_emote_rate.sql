WITH snaps AS (SELECT snapshot_at, name, max(viewers) AS viewers FROM named WHERE name IS NOT NULL GROUP BY 1, 2),
em AS (
  SELECT s.snapshot_at, s.name, sum(cc.total_emotes)::BIGINT AS emotes
  FROM snaps s JOIN cc ON cc.channel = '#' || s.name
   AND cc.window_end > s.snapshot_at AND cc.window_end <= s.snapshot_at + INTERVAL 30 MINUTE
  GROUP BY 1, 2)
SELECT s.snapshot_at, s.name AS channel, s.viewers, coalesce(em.emotes, 0)::BIGINT AS emotes,
  CASE WHEN s.viewers IS NULL OR s.viewers = 0 THEN NULL ELSE coalesce(em.emotes, 0) * 1000.0 / s.viewers END AS rate
FROM snaps s LEFT JOIN em USING (snapshot_at, name)
