"""Column expressions shared by the operators."""

from chatlens.functions.columns import (
    ascii_lower, channel_name, format_seconds,
    iso_timestamp, literal_regex, numeric_id, parse_seconds, scaled_truncate,
    tumbling_end, whitespace_trim,
)

__all__ = [
    "ascii_lower", "channel_name", "format_seconds",
    "iso_timestamp", "literal_regex", "numeric_id", "parse_seconds", "scaled_truncate",
    "tumbling_end", "whitespace_trim",
]
