SELECT window_end, channel, global_emotes, subscriber_emotes, total_emotes
FROM cc, (SELECT max(window_end) AS as_of FROM cc) lim
WHERE window_end > as_of - INTERVAL 10 MINUTE AND window_end <= as_of
