SELECT e.code, e.is_free, count(*) AS uses, count(DISTINCT tok.channel) AS channels
FROM (SELECT DISTINCT code, is_free FROM entries) e
JOIN tok ON tok.token = e.code
WHERE NOT EXISTS (SELECT 1 FROM dict WHERE dict.code = e.code AND dict.is_free = e.is_free)
GROUP BY e.code, e.is_free
