SELECT code, emote_id, is_free, usage_count FROM dict
