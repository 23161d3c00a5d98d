"""Listing snapshots: channel picks, summaries, video slices, and joins to rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import ascii_lower, channel_name
from chatlens.session import as_utc

SNAPSHOT_SPAN_MINUTES = 30
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30}


def _ranked_slice(df: DataFrame, order, offset: int, limit: int) -> DataFrame:
    """Rows ranked offset+1 .. offset+limit by ``order``.

    The global order is taken with a bounded top-(offset+limit) first, so the
    single-partition numbering only ever sees that many rows.
    """
    top = df.orderBy(*order).limit(offset + limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .where(F.col("rank") > offset))


def active_channels(streams: DataFrame, snapshot_at: dt.datetime, stream_type: str | None = "live",
                    game: str | None = None, language: str | None = None,
                    offset: int = 0, limit: int = 500) -> DataFrame:
    """Most-viewed channels of one snapshot, names normalised, ranked."""
    s = streams.where(F.col("snapshot_at") == F.lit(as_utc(snapshot_at)))
    for col, value in (("stream_type", stream_type), ("game", game), ("language", language)):
        if value is not None:
            s = s.where(F.col(col) == F.lit(value))
    per_name = (s.select(ascii_lower("channel_name").alias("channel"), "viewers")
                .where(F.col("channel").isNotNull())
                .groupBy("channel").agg(F.max("viewers").alias("viewers")))
    order = [F.col("viewers").desc(), F.col("channel").asc()]
    return _ranked_slice(per_name, order, offset, limit).select("rank", "channel", "viewers")


def stream_summary(streams: DataFrame, game: str | None = None) -> DataFrame:
    """Per snapshot: distinct live channels and their viewers (each channel once).

    A snapshot whose entries name no channel has none, and no viewers.
    """
    s = streams if game is None else streams.where(F.col("game") == F.lit(game))
    per_channel = (s.select("snapshot_at", ascii_lower("channel_name").alias("channel"), "viewers")
                   .groupBy("snapshot_at", "channel").agg(F.max("viewers").alias("viewers")))
    named = F.sum(F.when(F.col("channel").isNotNull(), F.col("viewers")))
    return (per_channel.groupBy("snapshot_at")
            .agg(F.count("channel").alias("channels"),
                 F.when(F.count("channel") == 0, 0).otherwise(named).alias("viewers")))


def top_videos(videos: DataFrame, as_of: dt.datetime | None = None, game: str | None = None,
               broadcast_types: tuple[str, ...] = (), period: str = "all",
               offset: int = 1100, limit: int = 1000) -> DataFrame:
    """A ranked slice of videos by views; each video from its most recent page."""
    latest = F.max_by(F.struct("video_id", "views", "game", "broadcast_type", "published_at"),
                      F.struct("fetched_at", "page_id", (-F.col("item_no")).alias("i")))
    v = (videos.where(F.col("video_id").isNotNull())
         .groupBy("video_id").agg(latest.alias("v")).select("v.*"))
    if game is not None:
        v = v.where(F.col("game") == F.lit(game))
    if broadcast_types:
        v = v.where(F.col("broadcast_type").isin(list(broadcast_types)))
    if period != "all":
        as_of = as_utc(as_of)
        start = as_of - dt.timedelta(days=PERIOD_DAYS[period])
        v = v.where((F.col("published_at") >= F.lit(start)) & (F.col("published_at") <= F.lit(as_of)))
    v = v.where(F.col("views").isNotNull())
    order = [F.col("views").desc(), F.col("video_id").asc()]
    return _ranked_slice(v, order, offset, limit).select(
        "rank", "video_id", "views", "game", "broadcast_type")


def _normalised_snapshots(streams: DataFrame) -> DataFrame:
    return streams.withColumn("name", ascii_lower("channel_name")).where(F.col("name").isNotNull())


def game_emote_totals(counts: DataFrame, streams: DataFrame) -> DataFrame:
    """Emote uses per game, each window credited to its channel's latest listed game.

    An as-of join without a range join: snapshot rows and window rows of a
    channel are merged into one time-ordered sequence, and each window takes
    the last snapshot seen before it (snapshots sort first at equal times).
    The sequence per channel is bounded by its rollup windows, not its chat.
    """
    best = F.max_by(F.struct("game"), F.struct("viewers", (-F.col("stream_id")).alias("neg_id")))
    snaps = (_normalised_snapshots(streams).groupBy("name", "snapshot_at").agg(best.alias("g"))
             .select("name", F.col("snapshot_at").alias("t"), F.lit(0).alias("kind"), "g",
                     *[F.lit(None).cast(t).alias(c) for c, t in
                       (("channel", "string"), ("global_emotes", "bigint"),
                        ("subscriber_emotes", "bigint"), ("total_emotes", "bigint"))]))
    wins = counts.select(channel_name("channel").alias("name"), F.col("window_end").alias("t"),
                         F.lit(1).alias("kind"), F.lit(None).cast("struct<game:string>").alias("g"),
                         "channel", "global_emotes", "subscriber_emotes", "total_emotes")
    w = (Window.partitionBy("name").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (snaps.unionByName(wins)
              .withColumn("listed", F.last("g", ignorenulls=True).over(w))
              .where(F.col("kind") == 1))
    return (tagged.groupBy(F.col("listed.game").alias("game"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_distinct("channel").alias("channels"),
                 F.sum("global_emotes").alias("global_emotes"),
                 F.sum("subscriber_emotes").alias("subscriber_emotes"),
                 F.sum("total_emotes").alias("total_emotes")))


def viewer_emote_rate(counts: DataFrame, streams: DataFrame,
                      span_minutes: int = SNAPSHOT_SPAN_MINUTES) -> DataFrame:
    """Per (snapshot, channel): viewers, emotes in the following span, and per-1000 rate.

    A range join done as an equi-join: snapshot times fall in fixed buckets of
    the span's width, and each window only needs the two buckets that can hold
    a snapshot in [window_end - span, window_end).
    """
    width_us = span_minutes * 60 * 1_000_000
    span = F.expr(f"INTERVAL {int(span_minutes)} MINUTES")
    snaps = (_normalised_snapshots(streams).groupBy("snapshot_at", "name")
             .agg(F.max("viewers").alias("viewers")))
    sb = snaps.select("snapshot_at", "name",
                      F.floor(F.unix_micros("snapshot_at") / F.lit(width_us)).alias("bucket"))
    b = F.floor(F.unix_micros("window_end") / F.lit(width_us))
    wb = (counts.where(F.col("channel").startswith("#")).select(channel_name("channel").alias("name"), "window_end", "total_emotes",
                        F.explode(F.array(b - 1, b)).alias("bucket")))
    emotes = (sb.join(wb, ["name", "bucket"])
              .where((F.col("snapshot_at") < F.col("window_end"))
                     & (F.col("window_end") <= F.col("snapshot_at") + span))
              .groupBy("snapshot_at", "name").agg(F.sum("total_emotes").alias("emotes")))
    rate = F.when(F.col("viewers").isNull() | (F.col("viewers") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("emotes") * F.lit(1000.0) / F.col("viewers"))
    return (snaps.join(emotes, ["snapshot_at", "name"], "left")
            .select("snapshot_at", F.col("name").alias("channel"), "viewers",
                    F.coalesce(F.col("emotes"), F.lit(0)).cast("bigint").alias("emotes"))
            .withColumn("rate", rate))
