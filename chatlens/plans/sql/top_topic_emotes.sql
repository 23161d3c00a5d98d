WITH ids AS (
  SELECT e.key AS code, arg_max(json_extract_string(e.value, '$'), e.id) AS emote_id
  FROM catalog_files, json_each(catalog_files.body) AS e
  WHERE catalog_files.path = 'catalog/topic_ids.json' GROUP BY e.key),
tot AS (SELECT emote_name, sum(count)::BIGINT AS count FROM tc GROUP BY emote_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, emote_name) AS INTEGER) AS rank, emote_name, count,
  CAST(trunc(1.0::DOUBLE * count) AS BIGINT) AS scaled_count, coalesce(ids.emote_id, '1077156') AS emote_id
FROM tot LEFT JOIN ids ON ids.code = tot.emote_name
ORDER BY count DESC, emote_name LIMIT 10
