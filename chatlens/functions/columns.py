"""Scalar column expressions (all JVM built-ins, no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chat times on the message topic and in archives: second precision, UTC.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Listing metadata times: ISO-8601 ending in Z, with an optional fraction.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

# Address of an emote's image.
IMAGE_URL = "http://static-cdn.jtvnw.net/emoticons/v1/{id}/5.0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_name(c) -> Column:
    """Stored channel '#name' -> display name 'name' (drops one leading '#')."""
    c = _col(c)
    return F.when(c.startswith("#"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def json_object(c, schema: str) -> Column:
    """A text that is one JSON object, and nothing else, parsed as ``schema``; else null.

    Within brackets, text after the object is invalid or makes a second element.
    """
    items = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), f"array<{schema}>")
    return F.when(F.size(items) == 1, items[0])


def ascii_lower(c) -> Column:
    """Drop every non-ASCII character, then lower-case (listing channel names)."""
    return F.lower(F.regexp_replace(_col(c), r"[^\x00-\x7F]", ""))


def whitespace_trim(c) -> Column:
    """Remove surrounding white space, including CR and LF (unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_seconds(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (exact shape, real instant, UTC) -> TIMESTAMP or null."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_SHAPE), F.try_to_timestamp(c, F.lit(SECONDS_FORMAT)))


def format_seconds(c) -> Column:
    """TIMESTAMP -> 'yyyy-MM-dd HH:mm:ss' in the session zone (fraction truncated)."""
    return F.date_format(_col(c), SECONDS_FORMAT)


def iso_timestamp(c) -> Column:
    """ISO-8601 text with 'Z' and optional fraction -> TIMESTAMP or null."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_FORMAT))


def scaled_truncate(c, scale: float) -> Column:
    """scale * c in double precision, truncated toward zero, as BIGINT."""
    return (F.lit(float(scale)).cast("double") * _col(c).cast("double")).cast("bigint")


def image_url(emote_id, template: str = IMAGE_URL) -> Column:
    """Where an emote's image is, from its id."""
    return F.replace(F.lit(template), F.lit("{id}"), _col(emote_id))


def numeric_id(c) -> Column:
    """Decimal-digit id text -> DECIMAL(38,0) for numeric ordering (10 beats 9)."""
    return _col(c).try_cast("decimal(38,0)")


def tumbling_end(ts, seconds: int = 12) -> Column:
    """End of the epoch-aligned tumbling window [start, end) containing ``ts``."""
    return F.window(_col(ts), f"{int(seconds)} seconds").end


def literal_regex(text: str) -> str:
    """Java-regex fragment matching ``text`` literally."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)
