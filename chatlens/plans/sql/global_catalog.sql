SELECT emote_id, code FROM gcat
