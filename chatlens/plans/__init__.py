"""Query entry points: ``fn(spark, data_dir, **params) -> DataFrame``.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
"""
