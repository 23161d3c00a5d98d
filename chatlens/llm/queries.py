"""The training-data operations applied to the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import fingerprints, langid, linededup, mixing, neardup, packing, quality, simhash, topk, toxicity
from chatlens.llm.common import in_fold, table


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and the SHA-256 of what stays, per document."""
    return (linededup.dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"), words=2)


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out of learning."""
    documents = table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    languages, network = langid.learn_languages(documents.where(~held_out))
    return (langid.identify_languages(documents, languages, network)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read, how often and in which order, so that small sources count more."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "epoch", "block", "position")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by id, is held out of learning."""
    documents, held_out = table(spark, data_dir, "documents"), in_fold(5, 0)
    model = toxicity.learn_toxicity(documents, table(spark, data_dir, "labels").where(~held_out))
    return _graded(toxicity.score_toxicity(documents, model), held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of them, by id, is held out of learning."""
    documents, held_out = table(spark, data_dir, "documents"), in_fold(3, 1)
    model = quality.learn_quality(documents, table(spark, data_dir, "labels").where(~held_out))
    return _graded(quality.score_quality(documents, model), held_out)


def _graded(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell a half-edited text from an unrelated one."""
    return fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each whose id is divisible by 20, in steps of 1/64."""
    embeddings = table(spark, data_dir, "embeddings")
    plain = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return topk.top_k(embeddings.where(plain).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
