-- Valid chat messages of the message topic, each record position once (DuckDB).
rec AS (
  SELECT DISTINCT ON (topic_partition, topic_offset)
    topic_partition, topic_offset, received_at, value
  FROM chat_records
  ORDER BY topic_partition, topic_offset),
cls AS (
  SELECT *,
    CASE
      WHEN coalesce(try(json_type(value)), '') <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(try(json_type(value, '$.channel')), '') <> 'VARCHAR' THEN 'bad_channel'
      WHEN coalesce(try(json_type(value, '$.message')), '') <> 'VARCHAR' THEN 'bad_message'
      WHEN coalesce(try(json_type(value, '$.time')), '') <> 'VARCHAR'
        OR NOT regexp_full_match(json_extract_string(value, '$.time'),
                                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR try_strptime(json_extract_string(value, '$.time'), '%Y-%m-%d %H:%M:%S') IS NULL
      THEN 'bad_time'
    END AS reason
  FROM rec),
msg AS (
  SELECT topic_partition, topic_offset, received_at,
    json_extract_string(value, '$.channel') AS channel,
    json_extract_string(value, '$.username') AS username,
    json_extract_string(value, '$.message') AS message,
    strptime(json_extract_string(value, '$.time'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM cls WHERE reason IS NULL),
tok AS (
  SELECT topic_partition, topic_offset, channel, ts, received_at,
    unnest(string_split(message, ' ')) AS token,
    generate_subscripts(string_split(message, ' '), 1) - 1 AS pos
  FROM msg),
