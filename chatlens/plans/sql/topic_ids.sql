SELECT e.key AS key, arg_max(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') ELSE CAST(e.value AS VARCHAR) END, e.id) AS value
FROM catalog_files, json_each(catalog_files.body) AS e
WHERE catalog_files.path = 'catalog/topic_ids.json'
GROUP BY e.key
