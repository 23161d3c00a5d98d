WITH listed AS (SELECT channel AS owner, unnest(emotes) AS e FROM channel_emote_sets),
owned AS (
  SELECT DISTINCT owner, d.code FROM listed JOIN dict d ON listed.e.id = d.emote_id AND NOT d.is_free),
said AS (
  SELECT tok.token, tok.channel, m.username
  FROM tok JOIN msg m USING (topic_partition, topic_offset))
SELECT owner, count(DISTINCT code), count(*) FILTER (WHERE channel = '#' || owner),
  count(*) FILTER (WHERE channel <> '#' || owner),
  count(DISTINCT channel) FILTER (WHERE channel <> '#' || owner), count(DISTINCT username)
FROM owned LEFT JOIN said ON said.token = owned.code
GROUP BY owner
