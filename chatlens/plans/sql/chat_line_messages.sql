WITH lines AS (
  SELECT chunk_id, received_at,
    CAST(generate_subscripts(list_filter(string_split(value, chr(13) || chr(10)), lambda x: x <> ''), 1) - 1 AS INTEGER) AS line_no,
    unnest(list_filter(string_split(value, chr(13) || chr(10)), lambda x: x <> '')) AS line
  FROM irc_chunks)
SELECT chunk_id, line_no,
  '#' || regexp_extract(line, '^:[A-Za-z0-9_]+![A-Za-z0-9_]+@[A-Za-z0-9_]+\.irc\.chatnet\.example PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
  regexp_extract(line, '^:([A-Za-z0-9_]+)!', 1) AS username,
  substr(line, length(regexp_extract(line, '^:[A-Za-z0-9_]+![A-Za-z0-9_]+@[A-Za-z0-9_]+\.irc\.chatnet\.example PRIVMSG #[A-Za-z0-9_]+ :', 0)) + 1) AS message,
  received_at
FROM lines
WHERE regexp_full_match(line, '(?s):[A-Za-z0-9_]+![A-Za-z0-9_]+@[A-Za-z0-9_]+\.irc\.chatnet\.example PRIVMSG #[A-Za-z0-9_]+ :.+')
  AND NOT regexp_full_match(regexp_replace(line, '^\s+|\s+$', '', 'g'), ':irc\.chatnet\.example NOTICE \* :(Login unsuccessful|Error logging in)*')
