SELECT code, is_free, usage_count FROM dusage
