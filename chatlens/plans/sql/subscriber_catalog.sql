SELECT emote_id, code FROM scat
