WITH listed AS (SELECT channel, unnest(emotes) AS e FROM channel_emote_sets),
telling AS (
  SELECT code, any_value(listed.channel) AS owner
  FROM listed JOIN vcodes ON listed.e.id = vcodes.emote_id
  WHERE code NOT IN (SELECT code FROM gcat)
  GROUP BY code HAVING count(DISTINCT listed.channel) = 1)
SELECT m.username, owner, count(*), count(DISTINCT code), min(m.ts), max(m.ts)
FROM tok JOIN telling ON tok.token = telling.code JOIN msg m USING (topic_partition, topic_offset)
WHERE m.username IS NOT NULL
GROUP BY m.username, owner
