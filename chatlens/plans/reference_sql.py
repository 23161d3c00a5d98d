"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each statement reads the landed tables registered as views under their own
names. The shared steps live in ``sql/chat_views.sql`` (valid messages and
tokens) and ``sql/dictionary_views.sql`` (the match dictionary); each query's
final SELECT is its own file. The tests compare every query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "sql"

# query name -> (shared views it needs, file of its final SELECT)
_QUERIES = {
    "decode_messages": (("chat",), "decoded_messages"),
    "rejected_records": (("chat",), "rejected_records"),
    "tokens": (("chat",), "message_tokens"),
    "topic_tokens": (("chat",), "topic_tokens"),
    "dedupe_records": (("chat",), "content_dedupe"),
    "arrival_lag": (("chat",), "arrival_lag"),
    "raw_lines": ((), "raw_lines"),
    "dictionary_read": ((), "topic_ids"),
    "global_catalog": (("dictionary",), "global_catalog"),
    "subscriber_catalog": (("dictionary",), "subscriber_catalog"),
    "paid_only_catalog": (("dictionary",), "paid_only_catalog"),
    "valid_codes": (("dictionary",), "valid_codes"),
    "historical_usage": (("dictionary",), "historical_usage"),
    "frequent_emotes": (("dictionary",), "frequent_emotes"),
    "invert_dictionary": (("dictionary",), "invert_dictionary"),
    "dictionary_usage": (("dictionary",), "dictionary_usage"),
    "reduced_dictionary": (("dictionary",), "reduced_dictionary"),
    "emote_dictionary": (("dictionary",), "emote_dictionary"),
    "channel_counts": (("chat", "dictionary"), "channel_counts"),
    "emote_counts": (("chat", "dictionary"), "emote_counts"),
    "topic_counts": (("chat",), "topic_counts"),
    "emote_occurrences": (("chat", "dictionary"), "emote_occurrences"),
    "message_tier_counts": (("chat", "dictionary"), "message_tier_counts"),
    "channel_activity": (("chat", "dictionary"), "channel_activity"),
    "global_emote_trend": (("chat", "dictionary"), "global_emote_trend"),
    "late_window_records": (("chat", "dictionary"), "late_window_records"),
    "topic_totals": (("chat",), "topic_totals"),
    "top_channels": (("chat", "dictionary"), "top_channels"),
    "hourly_channel_counts": (("chat", "dictionary"), "hourly_channel_counts"),
    "sliding_counts": (("chat", "dictionary"), "minute_sliding_counts"),
    "free_occurrences": (("chat", "dictionary"), "free_occurrences"),
    "paid_occurrences": (("chat", "dictionary"), "paid_occurrences"),
    "topic_channel_spread": (("chat",), "topic_channel_spread"),
    "line_kinds": ((), "line_kinds"),
    "parse_chat_lines": ((), "chat_line_messages"),
    "unmatched_emote_candidates": (("chat", "dictionary"), "unmatched_emote_candidates"),
    "dictionary_coverage": (("chat", "dictionary"), "dictionary_coverage"),
    "channel_totals": (("chat", "dictionary", "rollups"), "channel_totals"),
    "lookback_filter": (("chat", "dictionary", "rollups"), "lookback_filter"),
    "attach_emote_ids": (("chat", "dictionary", "rollups"), "attach_emote_ids"),
    "attach_topic_ids": (("chat", "dictionary", "rollups"), "topic_totals_with_ids"),
    "top_topic_emotes": (("chat", "dictionary", "rollups"), "top_topic_emotes"),
    "normalize_streams": (("listing",), "normalize_streams"),
    "stream_summary": (("listing",), "stream_summary"),
    "viewer_emote_rate": (("chat", "dictionary", "rollups", "listing"), "viewer_emote_rate"),
    "game_emote_totals": (("chat", "dictionary", "rollups", "listing"), "game_emote_totals"),
    "channel_emote_diversity": (("chat", "dictionary"), "channel_emote_diversity"),
    "chatter_emotes": (("chat", "dictionary"), "chatter_emotes"),
    "audience_overlap": (("chat",), "audience_overlap"),
    "paid_emote_reach": (("chat", "dictionary"), "paid_emote_reach"),
    "emote_first_seen": (("chat", "dictionary"), "emote_first_seen"),
    "video_highlights": (("dictionary",), "video_highlights"),
    "audience_flow": (("chat",), "audience_flow"),
    "inferred_subscriptions": (("chat", "dictionary"), "inferred_subscriptions"),
    "broadcast_reports": (("chat", "dictionary", "listing"), "broadcast_reports"),
    "trending_emotes": (("chat", "dictionary"), "trending_emotes"),
    "watchlist_refresh": (("listing",), "watchlist_changes"),
}

_VIEWS = {"chat": "chat_views", "dictionary": "dictionary_views", "rollups": "rollup_views",
          "listing": "listing_views"}


def _read(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def names() -> list[str]:
    return list(_QUERIES)


def sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    views, final = _QUERIES[name]
    body = _read(final)
    if not views:
        return body
    ctes = "\n".join(_read(_VIEWS[v]) for v in views).rstrip().rstrip(",")
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
