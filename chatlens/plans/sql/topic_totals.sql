SELECT token AS emote_name, count(*) AS count FROM tok WHERE contains(token, 'Footy') GROUP BY token
