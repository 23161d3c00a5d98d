"""chatlens: live-stream chat emote analytics on Spark.

The package turns chat-server reads and message-topic records into typed chat
messages, builds the free/paid emote match dictionary from catalogs and archived
chat, counts emote use per channel, emote and topic in 12-second event-time
windows, and serves leaderboards, timelines and running totals from those
rollups. Every operator is a DataFrame -> DataFrame function, so the same code
runs in batch jobs and in Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions (names, times, scaling, regexes)
* ``sources``    readers and decoders for landed tables, plus sinks
* ``operators``  matching, rollups, reports, dictionary build, audits
* ``streaming``  long-running jobs with checkpoints and idempotent upserts
* ``plans``      one entry point per query, ``fn(spark, data_dir, **params)``
"""

__version__ = "0.1.0"
