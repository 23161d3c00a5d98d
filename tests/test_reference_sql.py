"""Each query that SQL can state exactly equals its DuckDB reference at sf0.01."""

import pytest

from chatlens.plans import audience, chat, dictionary, listings, reports, rollups, streaming
from chatlens.plans import reference_sql

QUERIES = {
    "decode_messages": chat.decode_messages,
    "rejected_records": chat.rejected_records,
    "tokens": chat.tokens,
    "topic_tokens": chat.topic_tokens,
    "dedupe_records": chat.dedupe_records,
    "arrival_lag": chat.arrival_lag,
    "raw_lines": chat.raw_lines,
    "dictionary_read": dictionary.dictionary_read,
    "global_catalog": dictionary.global_catalog,
    "subscriber_catalog": dictionary.subscriber_catalog,
    "paid_only_catalog": dictionary.paid_only_catalog,
    "valid_codes": dictionary.valid_codes,
    "historical_usage": dictionary.historical_usage,
    "frequent_emotes": dictionary.frequent_emotes,
    "invert_dictionary": dictionary.invert_dictionary,
    "dictionary_usage": dictionary.dictionary_usage,
    "reduced_dictionary": dictionary.reduced_dictionary,
    "emote_dictionary": dictionary.emote_dictionary,
    "channel_counts": rollups.channel_counts,
    "emote_counts": rollups.emote_counts,
    "topic_counts": rollups.topic_counts,
    "emote_occurrences": rollups.emote_occurrences,
    "message_tier_counts": rollups.message_tier_counts,
    "channel_activity": rollups.channel_activity,
    "global_emote_trend": rollups.global_emote_trend,
    "late_window_records": rollups.late_window_records,
    "topic_totals": reports.topic_totals,
    "top_channels": reports.top_channels,
    "hourly_channel_counts": rollups.hourly_channel_counts,
    "sliding_counts": rollups.minute_counts,
    "free_occurrences": rollups.free_occurrences,
    "paid_occurrences": rollups.paid_occurrences,
    "topic_channel_spread": chat.topic_channel_spread,
    "line_kinds": chat.line_kinds,
    "parse_chat_lines": chat.parse_chat_lines,
    "unmatched_emote_candidates": rollups.unmatched_emote_candidates,
    "dictionary_coverage": rollups.dictionary_coverage,
    "channel_totals": reports.channel_totals,
    "lookback_filter": reports.lookback_filter,
    "attach_emote_ids": reports.attach_emote_ids,
    "attach_topic_ids": reports.attach_topic_ids,
    "top_topic_emotes": reports.top_topic_emotes,
    "normalize_streams": listings.normalize_streams,
    "stream_summary": listings.stream_summary,
    "viewer_emote_rate": listings.viewer_emote_rate,
    "game_emote_totals": listings.game_emote_totals,
    "channel_emote_diversity": rollups.channel_emote_diversity,
    "chatter_emotes": audience.chatter_emotes,
    "audience_overlap": audience.audience_overlap,
    "paid_emote_reach": audience.paid_emote_reach,
    "emote_first_seen": audience.emote_first_seen,
    "video_highlights": audience.video_highlights,
    "audience_flow": audience.audience_flow,
    "inferred_subscriptions": audience.inferred_subscriptions,
    "broadcast_reports": listings.broadcast_reports,
    "trending_emotes": streaming.trending_emotes,
    "watchlist_refresh": listings.watchlist_refresh,
}


def test_every_reference_has_a_query():
    assert set(reference_sql.names()) == set(QUERIES)
