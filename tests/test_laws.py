"""Laws between queries, checked on the small table copy with nulls, repeats and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.plans import chat, dictionary, listings, reports, rollups


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_every_position_decoded_or_rejected_once(spark, odd):
    ok = chat.decode_messages(spark, odd).select("topic_partition", "topic_offset")
    bad = chat.rejected_records(spark, odd).select("topic_partition", "topic_offset")
    allpos = (spark.read.parquet(f"{odd}/chat_records.parquet")
              .select("topic_partition", "topic_offset").distinct())
    assert ok.count() + bad.count() == allpos.count()
    assert ok.intersect(bad).count() == 0


def test_copies_sum_to_messages(spark, odd):
    copies = chat.dedupe_records(spark, odd).agg(F.sum("copies")).first()[0]
    assert copies == chat.decode_messages(spark, odd).count()


def test_occurrences_equal_channel_totals(spark, odd):
    occ = rollups.emote_occurrences(spark, odd).count()
    total = rollups.channel_counts(spark, odd).agg(F.sum("total_emotes")).first()[0]
    assert occ == total
    per_window = (rollups.emote_counts(spark, odd).groupBy("channel", "window_end")
                  .agg(F.sum("count").alias("n")))
    nonzero = (rollups.channel_counts(spark, odd).where("total_emotes > 0")
               .select("channel", "window_end", F.col("total_emotes").alias("n")))
    assert per_window.exceptAll(nonzero).count() == 0 and nonzero.exceptAll(per_window).count() == 0


def test_dictionary_laws(spark, odd):
    d = dictionary.emote_dictionary(spark, odd)
    assert d.where("usage_count <= 100").count() == 0
    assert d.count() == d.select("code", "is_free").distinct().count()


def test_running_sum_ends_at_scaled_total(spark, odd):
    rs = reports.topic_running_sum(spark, odd, scale=5.1)
    last = rs.groupBy("emote_name").agg(F.max_by("running_sum", "window_end").alias("last"))
    totals = reports.topic_totals(spark, odd)
    joined = last.join(totals, "emote_name").collect()
    assert joined and all(r["last"] == int(5.1 * r["count"]) for r in joined)


def test_listings_on_odd_pages(spark, odd):
    listed = (spark.read.parquet(f"{odd}/video_pages.parquet")
              .agg(F.expr("sum(json_array_length(get_json_object(body, '$.vods')))")).first()[0])
    assert listings.normalize_videos(spark, odd).count() == listed
    snapshots = listings.normalize_streams(spark, odd).select("snapshot_at").distinct().count()
    assert listings.stream_summary(spark, odd).count() == snapshots > 0
