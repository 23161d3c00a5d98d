-- Live-stream listing entries (DuckDB).
spages AS (
  SELECT page_id, snapshot_at, request_offset, body FROM stream_pages
  WHERE json_valid(body) AND json_type(body, '$.streams') = 'ARRAY'),
streams AS (
  SELECT page_id, CAST(s.key AS INTEGER) AS item_no, snapshot_at, request_offset,
    TRY_CAST(json_extract_string(s.value, '$._id') AS BIGINT) AS stream_id,
    json_extract_string(s.value, '$.game') AS game,
    TRY_CAST(json_extract_string(s.value, '$.viewers') AS BIGINT) AS viewers,
    json_extract_string(s.value, '$.stream_type') AS stream_type,
    try_strptime(json_extract_string(s.value, '$.created_at'), ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) AS created_at,
    TRY_CAST(json_extract_string(s.value, '$.channel._id') AS BIGINT) AS channel_id,
    json_extract_string(s.value, '$.channel.name') AS channel_name,
    json_extract_string(s.value, '$.channel.display_name') AS display_name,
    json_extract_string(s.value, '$.channel.language') AS language
  FROM spages, json_each(spages.body, '$.streams') AS s),
named AS (
  SELECT *, lower(regexp_replace(channel_name, '[^\x00-\x7F]', '', 'g')) AS name FROM streams),
