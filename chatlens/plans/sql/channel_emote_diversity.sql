SELECT channel, date_trunc('hour', ts) AS hour, count(*) AS uses,
  count(DISTINCT (token, d.is_free)) AS distinct_emotes,
  count(*) / count(DISTINCT (token, d.is_free)) AS uses_per_emote
FROM tok JOIN dict d ON tok.token = d.code
GROUP BY 1, 2
