SELECT emote_id, code FROM vcodes
