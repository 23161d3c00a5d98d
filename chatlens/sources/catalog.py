"""Small JSON object files landed whole (emote catalog, topic ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import json_object

GLOBAL_EMOTES_PATH = "catalog/global_emotes.json"
TOPIC_IDS_PATH = "catalog/topic_ids.json"


def _objects(files: DataFrame, paths: list[str]) -> DataFrame:
    # A map keeps every occurrence of a repeated key in text order; a JSON string value comes
    # back as the string itself and any other value but null as its compact JSON text.
    return (files.where(F.col("path").isin(paths))
            .select("path", json_object("body", "map<string,string>").alias("_m")))


def object_entries(files: DataFrame, path: str) -> DataFrame:
    """One row per distinct key of the JSON object in file ``path``: (key, value).

    A repeated key resolves to its last occurrence in the text. The object is a
    single small file; after the explode every later step is distributed.
    """
    return (_objects(files, [path])
            .select(F.posexplode("_m").alias("pos", "key", "value"))
            .groupBy("key")
            .agg(F.max_by(F.coalesce("value", F.lit("null")), "pos").alias("value")))


def unreadable_files(files: DataFrame, paths: list[str]) -> DataFrame:
    """Catalog files among ``paths`` whose body is not one JSON object: (path, error)."""
    return (_objects(files, paths)
            .where(F.col("_m").isNull())
            .select("path", F.lit("body is not a JSON object").alias("error")))
