WITH per AS (SELECT snapshot_at, name, max(viewers) AS viewers FROM named WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT snapshot_at, count(*) AS channels, sum(viewers)::BIGINT AS viewers FROM per GROUP BY snapshot_at
