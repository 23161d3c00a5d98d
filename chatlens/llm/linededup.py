"""Remove lines that many documents share, keeping each in one document.

Navigation bars, licence notices and other boilerplate repeat line by line across documents.
Lines are exploded with their position, normalised and hashed; documents are counted per hash,
and each document is put together again, by position, from the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import materialize, quoted

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: Column) -> Column:
    """The lines of a text as an array; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def dedup_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS,
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with ``text`` cleaned, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and is found in at least
    ``min_documents`` different documents is dropped everywhere but in the document with the
    largest ``doc_id`` among them, which keeps all its copies. ``n_lines`` counts the lines
    before dropping. Null and empty texts come back as an empty text of one line. Rows without
    a ``doc_id`` are not counted as documents and stay whole; rows that repeat a ``doc_id``
    count once and are all cleaned. Existing columns named ``n_lines`` or ``n_dropped`` are
    replaced, all others are kept.

    Keys are compared by two 64-bit hashes. A line of a third of all documents is counted by
    partial aggregation. Shared lines are written before their places are looked up, so that both
    sides of that join are plain shuffles, of which adaptive execution splits the hot line's.
    """
    row = F.xxhash64(F.coalesce("text", F.lit("")))
    places = materialize(
        documents.where(F.length("text") >= min_chars)
        .select(F.col("doc_id").alias("doc"), row.alias("row"),
                F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
        .where((F.length("line") >= min_chars) & F.col("doc").isNotNull())
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= min_chars)
        .select("doc", "row", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line_places")
    shared = materialize(places.groupBy("h1", "h2")
                         .agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("holder"))
                         .where(F.col("docs") >= min_documents).select("h1", "h2", "holder"), "shared_lines")
    dropped = (places.join(shared, ["h1", "h2"]).where(F.col("doc") < F.col("holder"))
               .groupBy("doc", "row").agg(F.collect_set("pos").alias("gone")))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    stay = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")),
                       lambda p: F.get(F.col("lines"), p))
    text = F.when(F.col("gone").isNull(), F.coalesce("own.text", F.lit(""))).otherwise(F.array_join(stay, "\n"))
    # The caller's columns stay in a struct meanwhile, so that no name can clash.
    return (documents.select(F.struct(*map(quoted, columns)).alias("own"), F.col("doc_id").alias("doc"), row.alias("row"))
            .join(dropped, ["doc", "row"], "left")
            .withColumn("lines", text_lines(F.col("own.text")))
            .select(*[text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in columns],
                    F.size("lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.array_size("gone"), F.lit(0)).cast("bigint").alias("n_dropped")))
