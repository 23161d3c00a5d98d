SELECT emote_id, code FROM paid_only
