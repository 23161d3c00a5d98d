SELECT code, is_free, emote_id FROM reduced
