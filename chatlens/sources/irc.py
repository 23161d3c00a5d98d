"""Raw chat-server reads -> protocol lines -> kinds -> chat messages -> JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import format_seconds, literal_regex, whitespace_trim

DEFAULT_HOST = "irc.chatnet.example"
# User, nick and host-prefix words of a chat-server line prefix.
_WORD = "[A-Za-z0-9_]+"


def raw_lines(chunks: DataFrame) -> DataFrame:
    """Split each read on CR LF, drop empty pieces; ``line_no`` counts kept pieces.

    A bare CR or LF stays inside its line, and nothing is joined across reads.
    """
    pieces = F.filter(F.split(F.col("value"), "\r\n", -1), lambda x: x != F.lit(""))
    return (chunks.select("chunk_id", "listener", "received_at",
                          F.posexplode(pieces).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("int"))
            .select("chunk_id", "listener", "received_at", "line_no", "line"))


def _patterns(host: str) -> dict[str, str]:
    h = literal_regex(host)
    prefix = f"^:{_WORD}!{_WORD}@{_WORD}\\.{h} "
    return {
        "login_failure": f"^:{h} NOTICE \\* :(Login unsuccessful|Error logging in)*\\z",
        "join": f"{prefix}JOIN #({_WORD})\\z",
        # (?s): the body may hold bare CR/LF, U+2028 or any other character.
        "message": f"(?s)^:({_WORD})!{_WORD}@{_WORD}\\.{h} PRIVMSG #({_WORD}) :(.+)\\z",
        "welcome": f"^:{h} 001 ",
    }


def line_kinds(lines: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Label each line login_failure, ping, join, message or other; joins get a channel."""
    p = _patterns(host)
    line = F.col("line")
    kind = (F.when(whitespace_trim(line).rlike(p["login_failure"]), F.lit("login_failure"))
            .when(line == F.lit(f"PING :{host}"), F.lit("ping"))
            .when(line.rlike(p["join"]), F.lit("join"))
            .when(line.rlike(p["message"]), F.lit("message"))
            .otherwise(F.lit("other")))
    return lines.withColumn("kind", kind).withColumn(
        "channel", F.when(F.col("kind") == "join", F.regexp_extract(line, p["join"], 1)))


def parse_chat_lines(lines: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Message lines -> (chunk_id, line_no, channel, username, message, received_at)."""
    p = _patterns(host)["message"]
    line = F.col("line")
    return (lines.where(line.rlike(p))
            .select("chunk_id", "line_no",
                    F.concat(F.lit("#"), F.regexp_extract(line, p, 2)).alias("channel"),
                    F.regexp_extract(line, p, 1).alias("username"),
                    F.regexp_extract(line, p, 3).alias("message"),
                    "received_at"))


def publish_records(messages: DataFrame) -> DataFrame:
    """Encode chat messages as JSON topic records {channel, username, message, time}."""
    return messages.select(
        "chunk_id", "line_no",
        F.to_json(F.struct(
            F.col("channel"), F.col("username"), F.col("message"),
            format_seconds(F.col("received_at")).alias("time"))).alias("value"))


def login_failures(kinds: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Per listener with a login failure: count, first time, and later welcome.

    One aggregation pass: the welcome test compares the listener's latest
    welcome line with its first failure.
    """
    welcome = F.col("line").rlike(_patterns(host)["welcome"])
    failed = F.col("kind") == "login_failure"
    return (kinds.groupBy("listener")
            .agg(F.count_if(failed).alias("failure_lines"),
                 F.min(F.when(failed, F.col("received_at"))).alias("first_failure_at"),
                 F.max(F.when(welcome, F.col("received_at"))).alias("_last_welcome"))
            .where(F.col("failure_lines") > 0)
            .select("listener", "failure_lines", "first_failure_at",
                    F.coalesce(F.col("_last_welcome") >= F.col("first_failure_at"),
                               F.lit(False)).alias("welcomed")))
