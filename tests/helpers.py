"""Row normalisation for comparing Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["chat_records", "irc_chunks", "archive_chat", "video_pages", "stream_pages",
          "channel_emote_sets", "catalog_files"]


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str):
    return duck(data_dir).sql(sql).fetchall()


def assert_same_rows(spark_rows, ref_rows):
    a, b = norm_rows(spark_rows), norm_rows(ref_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(a.values())} ref={sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
