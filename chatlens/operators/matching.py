"""Tokenising chat messages and matching tokens to the emote dictionary.

Tokens are the pieces of a message split on the single space U+0020 only:
repeated, leading and trailing spaces give empty tokens, and tabs, no-break
spaces and U+2028 stay inside tokens. Matching is exact and case-sensitive. A
code in both tiers matches twice, once per tier.

The dictionary is a stored table of a few thousand rows after the usage cut, so
Spark knows its size and broadcasts it; only a dictionary too large for that
makes the match shuffle tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOPIC = "Footy"
POSITION = ["topic_partition", "topic_offset"]


def split_tokens(message_col: str = "message"):
    return F.split(F.col(message_col), " ", -1)


def tokens(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: position, pos (0-based), channel, ts, token (+ ``extra`` columns)."""
    return (messages.select(*POSITION, "channel", "ts", *extra,
                            F.posexplode(split_tokens()).alias("pos", "token"))
            .select(*POSITION, F.col("pos").cast("int").alias("pos"), "channel", "ts",
                    "token", *extra))


def topic_tokens(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Tokens containing ``topic`` as a case-sensitive substring.

    Messages without it are left out first, before they are shuffled or split.
    """
    about = messages.where(F.col("message").contains(F.lit(topic)))
    return tokens(about).where(F.col("token").contains(F.lit(topic)))


def dictionary_codes(dictionary: DataFrame, is_free: bool | None = None) -> DataFrame:
    d = dictionary.select("code", "is_free", *[c for c in dictionary.columns if c == "valid_from"])
    if is_free is not None:
        d = d.where(F.col("is_free") == F.lit(is_free))
    return d


def _matches(tok: DataFrame, codes: DataFrame):
    """The token equals the code; if codes have a time from which they hold, not before it."""
    same = tok["token"] == codes["code"]
    if "valid_from" in codes.columns:
        same = same & (codes["valid_from"].isNull() | (tok["ts"] >= codes["valid_from"]))
    return same


def occurrences(tok: DataFrame, dictionary: DataFrame, is_free: bool | None = None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Tokens that equal a dictionary code, as (position, pos, channel, ts, emote_name, is_free, *extra).

    ``is_free`` limits the match to one tier; None matches both tiers, so a code
    present in both gives two rows. A dictionary with a column ``valid_from`` matches each
    message with the codes that hold at its time; null holds always.
    """
    d = dictionary_codes(dictionary, is_free)
    return (tok.join(d, _matches(tok, d), "inner")
            .select(*POSITION, "pos", "channel", "ts",
                    F.col("token").alias("emote_name"), "is_free", *extra))


def tier_tagged_tokens(tok: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every token with ``is_free`` of each matching tier, or null when none matches.

    The left join keeps non-emote tokens, so a message without emotes still
    yields a row and rollups can emit zero rows for it.
    """
    d = dictionary_codes(dictionary)
    return tok.join(d, _matches(tok, d), "left").drop("code", "valid_from")


def message_tier_counts(messages: DataFrame, dictionary: DataFrame,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Free and paid emote uses per message; messages without emotes give (0, 0).

    Messages from ``chat_messages`` lie partitioned by position, so this shuffles nothing.
    ``extra`` message columns are carried through.
    """
    tagged = tier_tagged_tokens(tokens(messages, extra), dictionary)
    # The message columns are constant per position; grouping by them keeps the
    # aggregation buffers fixed-width (a hash aggregate).
    return (tagged.groupBy(*POSITION, "channel", "ts", *extra)
            .agg(F.count_if(F.col("is_free")).alias("free"),
                 F.count_if(~F.col("is_free")).alias("paid")))


def message_histogram(messages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per message, a map free-emote code -> uses; empty (not null) without any."""
    free = dictionary_codes(dictionary, True).select(F.col("code").alias("_code"))
    tok = tokens(messages)
    hits = (tok.join(free, tok["token"] == free["_code"], "left")
            .groupBy(*POSITION, "_code").agg(F.count(F.lit(1)).alias("n")))
    return (hits.groupBy(*POSITION)
            .agg(F.map_from_entries(
                F.filter(F.collect_list(F.struct(F.col("_code").alias("key"),
                                                 F.col("n").alias("value"))),
                         lambda e: e["key"].isNotNull())).alias("histogram")))
