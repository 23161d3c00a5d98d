-- Emote match dictionary built from catalogs and archived chat (DuckDB).
gentries AS (
  SELECT e.key AS code, e.value AS v, e.id AS ord
  FROM catalog_files, json_each(catalog_files.body) AS e
  WHERE catalog_files.path = 'catalog/global_emotes.json'),
glast AS (SELECT code, arg_max(v, ord) AS v FROM gentries GROUP BY code),
gcat AS (
  SELECT emote_id, max(code) AS code FROM (
    SELECT code,
      CASE json_type(v, '$.id')
        WHEN 'VARCHAR' THEN json_extract_string(v, '$.id')
        WHEN 'NULL' THEN NULL
        ELSE CAST(json_extract(v, '$.id') AS VARCHAR) END AS emote_id
    FROM glast)
  WHERE emote_id IS NOT NULL GROUP BY emote_id),
selem AS (SELECT unnest(emotes) AS e FROM channel_emote_sets),
scat AS (
  SELECT e.id AS emote_id, max(e.code) AS code FROM selem
  WHERE e.id IS NOT NULL AND e.code IS NOT NULL GROUP BY e.id),
paid_only AS (SELECT * FROM scat WHERE emote_id NOT IN (SELECT emote_id FROM gcat)),
vcodes AS (SELECT * FROM paid_only WHERE regexp_full_match(code, '[A-Za-z0-9_-]+')),
entries AS (
  SELECT emote_id, code, true AS is_free FROM gcat
  UNION ALL SELECT emote_id, code, false AS is_free FROM vcodes),
vpages AS (SELECT body FROM video_pages WHERE json_valid(body) AND json_type(body, '$.vods') = 'ARRAY'),
manifest AS (
  SELECT DISTINCT regexp_replace(json_extract_string(v.value, '$._id'), '^v', '') AS video_id
  FROM vpages, json_each(vpages.body, '$.vods') AS v),
atok AS (
  SELECT unnest(string_split(message, ' ')) AS code
  FROM archive_chat
  WHERE message IS NOT NULL AND video_id IN (SELECT video_id FROM manifest)),
husage AS (
  SELECT emote_id, is_free, count(*) AS usage_count
  FROM atok JOIN entries USING (code) GROUP BY emote_id, is_free),
frequent AS (SELECT * FROM husage WHERE usage_count > 100),
inv AS (
  SELECT code, is_free, arg_max(emote_id, TRY_CAST(emote_id AS HUGEINT)) AS emote_id
  FROM entries GROUP BY code, is_free),
dusage AS (
  SELECT code, is_free, arg_max(usage_count, TRY_CAST(emote_id AS HUGEINT)) AS usage_count
  FROM frequent JOIN entries USING (emote_id, is_free) GROUP BY code, is_free),
reduced AS (SELECT inv.* FROM inv SEMI JOIN dusage USING (code, is_free)),
dict AS (
  SELECT code, reduced.emote_id, is_free, dusage.usage_count
  FROM reduced JOIN dusage USING (code, is_free)),
