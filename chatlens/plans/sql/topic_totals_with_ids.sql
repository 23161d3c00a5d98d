WITH ids AS (
  SELECT e.key AS code, arg_max(json_extract_string(e.value, '$'), e.id) AS emote_id
  FROM catalog_files, json_each(catalog_files.body) AS e
  WHERE catalog_files.path = 'catalog/topic_ids.json' GROUP BY e.key)
SELECT emote_name, sum(count)::BIGINT AS count, coalesce(any_value(ids.emote_id), '1077156') AS emote_id
FROM tc LEFT JOIN ids ON ids.code = tc.emote_name GROUP BY emote_name
