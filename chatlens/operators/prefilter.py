"""A Bloom filter over the codes of a large catalog, which chat tokens pass before they are shuffled.

Most words of chat are no emotes. A dictionary of a few thousand codes is broadcast, so these words are
dropped where they are read. A catalog of a million codes joins by shuffle, and without a filter every
word would travel. The filter keeps all codes and, at ``BITS_PER_CODE``, about one other word in 70, so the
join that follows is exact. It is built by Spark and sent to the tasks as one value of at most 16 MB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_CODE = 16
# Powers of two: the filter has at least 2**10 words of 64 bits and at most 2**21. Beyond some 8 million codes
# more words pass.
LEAST_WORDS, MOST_WORDS = 10, 21


def _places(value: Column, words: int) -> list[tuple[Column, Column]]:
    """The two bits of a value: word and place in it, from disjoint parts of one hash."""
    h = F.xxhash64(value)
    return [(F.shiftrightunsigned(h, start + 6).bitwiseAND(F.lit(words - 1)).cast("int"),
             F.shiftrightunsigned(h, start).bitwiseAND(F.lit(63)).cast("int")) for start in (0, 32)]


def may_be_listed(value: str | Column, codes: DataFrame, column: str = "code") -> Column:
    """Whether ``value`` may be among ``codes``: true for each of them, false for most other values.

    ``codes`` is counted when this is called; it should be a stored table. Null gives null.
    """
    value = F.col(value) if isinstance(value, str) else value
    bits = max(codes.count() * BITS_PER_CODE - 1, 1).bit_length()
    words = 1 << min(max(bits - 6, LEAST_WORDS), MOST_WORDS)
    places = F.explode(F.array(*[F.struct(w.alias("word"), b.alias("bit")) for w, b in _places(F.col(column), words)]))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place.bit"))
    filled = codes.where(F.col(column).isNotNull()).select(places.alias("place")).select(F.col("place.word").alias("word"), mask.alias("mask"))
    zeros = codes.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("mask"))
    by_word = filled.unionByName(zeros).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    bloom = by_word.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "mask"))), lambda e: e["mask"]).alias("bloom")).scalar()
    first, second = [F.getbit(F.get(bloom, w), b) == 1 for w, b in _places(value, words)]
    return F.when(value.isNotNull(), first & second)
