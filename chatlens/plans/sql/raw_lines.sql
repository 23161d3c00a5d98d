SELECT chunk_id, listener, received_at,
  CAST(generate_subscripts(list_filter(string_split(value, chr(13) || chr(10)), lambda x: x <> ''), 1) - 1 AS INTEGER) AS line_no,
  unnest(list_filter(string_split(value, chr(13) || chr(10)), lambda x: x <> '')) AS line
FROM irc_chunks
