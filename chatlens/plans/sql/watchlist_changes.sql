WITH snaps AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS i, bool_and(page_id IN (SELECT page_id FROM spages)) AS complete
  FROM stream_pages GROUP BY snapshot_at),
since AS (SELECT *, coalesce(max(CASE WHEN complete THEN i END) OVER (ORDER BY i), 1) AS start FROM snaps),
best AS (
  SELECT snapshot_at, name FROM named WHERE stream_type = 'live' AND name IS NOT NULL
  GROUP BY snapshot_at, name
  QUALIFY row_number() OVER (PARTITION BY snapshot_at ORDER BY max(viewers) DESC NULLS LAST, name) <= 500),
picked AS (SELECT i, name FROM best JOIN snaps USING (snapshot_at)),
watched AS (SELECT DISTINCT since.i, name FROM since JOIN picked ON picked.i BETWEEN since.start AND since.i),
joined AS (SELECT i, name, 'join' AS action FROM watched w WHERE NOT EXISTS (FROM watched b WHERE b.name = w.name AND b.i = w.i - 1)),
gone AS (SELECT i + 1 AS i, name, 'leave' AS action FROM watched w WHERE NOT EXISTS (FROM watched a WHERE a.name = w.name AND a.i = w.i + 1))
SELECT snapshot_at, name, action FROM (FROM joined UNION ALL FROM gone) JOIN snaps USING (i)
