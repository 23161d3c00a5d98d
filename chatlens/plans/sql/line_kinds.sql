WITH lines AS (
  SELECT chunk_id, listener, received_at,
    CAST(generate_subscripts(list_filter(string_split(value, chr(13) || chr(10)), lambda x: x <> ''), 1) - 1 AS INTEGER) AS line_no,
    unnest(list_filter(string_split(value, chr(13) || chr(10)), lambda x: x <> '')) AS line
  FROM irc_chunks)
SELECT chunk_id, line_no, listener,
  CASE
    WHEN regexp_full_match(regexp_replace(line, '^\s+|\s+$', '', 'g'), ':irc\.chatnet\.example NOTICE \* :(Login unsuccessful|Error logging in)*') THEN 'login_failure'
    WHEN line = 'PING :irc.chatnet.example' THEN 'ping'
    WHEN regexp_full_match(line, ':[A-Za-z0-9_]+![A-Za-z0-9_]+@[A-Za-z0-9_]+\.irc\.chatnet\.example JOIN #[A-Za-z0-9_]+') THEN 'join'
    WHEN regexp_full_match(line, '(?s):[A-Za-z0-9_]+![A-Za-z0-9_]+@[A-Za-z0-9_]+\.irc\.chatnet\.example PRIVMSG #[A-Za-z0-9_]+ :.+') THEN 'message'
    ELSE 'other' END AS kind,
  CASE WHEN NOT regexp_full_match(regexp_replace(line, '^\s+|\s+$', '', 'g'), ':irc\.chatnet\.example NOTICE \* :(Login unsuccessful|Error logging in)*')
        AND line <> 'PING :irc.chatnet.example'
        AND regexp_full_match(line, ':[A-Za-z0-9_]+![A-Za-z0-9_]+@[A-Za-z0-9_]+\.irc\.chatnet\.example JOIN #[A-Za-z0-9_]+')
    THEN regexp_extract(line, ' JOIN #([A-Za-z0-9_]+)$', 1) END AS channel
FROM lines
