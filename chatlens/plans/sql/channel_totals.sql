SELECT channel, sum(global_emotes)::BIGINT AS global_emotes, sum(subscriber_emotes)::BIGINT AS subscriber_emotes,
  sum(total_emotes)::BIGINT AS total_emotes
FROM cc, (SELECT max(window_end) AS as_of FROM cc) lim
WHERE window_end > as_of - INTERVAL 10 MINUTE AND window_end <= as_of
GROUP BY channel
