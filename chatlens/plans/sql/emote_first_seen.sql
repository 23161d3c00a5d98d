SELECT d.code, d.is_free, make_timestamp((epoch_us(min(tok.ts)) // 12000000 + 1) * 12000000)
FROM dict d LEFT JOIN tok ON tok.token = d.code
GROUP BY d.code, d.is_free
