SELECT token AS emote_name, count(DISTINCT channel) AS channels, count(*) AS count, min(ts) AS first_seen
FROM tok WHERE contains(token, 'Footy') GROUP BY token
