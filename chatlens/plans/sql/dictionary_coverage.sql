SELECT channel, count(*) AS tokens,
  count(*) FILTER (WHERE token IN (SELECT code FROM dict)) AS emote_tokens,
  count(*) FILTER (WHERE token NOT IN (SELECT code FROM dict) AND lower(token) IN (SELECT lower(code) FROM dict)) AS case_only_tokens
FROM tok WHERE token <> '' GROUP BY channel
