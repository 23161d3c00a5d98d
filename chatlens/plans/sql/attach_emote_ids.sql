SELECT ec.*, dict.emote_id FROM ec LEFT JOIN dict ON dict.code = ec.emote_name AND dict.is_free = ec.is_free
