"""The corpus pipeline on small made-up documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row STRING"


def prose(seed, words=60):
    pool = "the that with have this from they would there their about which could other after first".split()
    return " ".join(np.random.default_rng(seed).choice(pool, words).tolist())


def test_different_texts_under_one_id_both_stay(spark):
    rows = [(1, prose(1), "en", "a", 1, "r"), (1, prose(2), "en", "a", 1, "r"), (1, prose(2), "en", "a", 1, "r"),
            (2, prose(1) + " more", "en", "a", 1, "r"), (None, prose(3), "en", "a", 1, "r"), (3, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert sorted(t for t in texts if t and t != rows[3][1] and t != rows[0][1]) == sorted([prose(2), prose(3)])
    assert len([t for t in texts if t in (rows[3][1], rows[0][1])]) == 1


def test_pipeline_packs_every_kind_of_document_that_stays(spark, tmp_path):
    shared = "This line is shared by very many documents here."
    rows = [(i, prose(i) + "\n" + shared, "en" if i % 2 else None, f"s{i % 2}", 1, "r") for i in range(60)]
    rows += [(100, prose(5) + "\n" + shared + " x", "en", "s1", 1, "r"), (101, "?! 12", None, "s0", 1, "r")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert found - {5, 100} == set(range(60)) - {5} and len(found & {5, 100}) == 1
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert all(r["n"] <= 1024 for r in sizes)
