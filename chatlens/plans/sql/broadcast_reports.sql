WITH shown AS (
  SELECT stream_id, name, snapshot_at, max(viewers) AS viewers
  FROM named WHERE stream_type = 'live' AND stream_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2, 3),
casts AS (
  SELECT stream_id, name, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
    max(viewers) AS peak, avg(viewers) AS mean
  FROM shown GROUP BY 1, 2),
uses AS (
  SELECT topic_partition, topic_offset, count(*) FILTER (WHERE d.is_free) AS free, count(*) FILTER (WHERE NOT d.is_free) AS paid
  FROM tok JOIN dict d ON tok.token = d.code GROUP BY 1, 2)
SELECT c.stream_id, c.name, first_seen, last_seen, any_value(peak), any_value(mean), count(m.ts), count(DISTINCT m.username),
  coalesce(sum(free), 0)::BIGINT, coalesce(sum(paid), 0)::BIGINT
FROM casts c
LEFT JOIN msg m ON m.channel = '#' || c.name AND m.ts >= first_seen AND m.ts < last_seen + INTERVAL 30 MINUTE
LEFT JOIN uses USING (topic_partition, topic_offset)
GROUP BY c.stream_id, c.name, first_seen, last_seen
