"""Chat records from the topic of a message broker."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = -2


def starting_offsets(topic: str, partitions: int, start: dict[int, int] | None = None) -> str:
    """The first offset of every partition, as the option ``startingOffsets`` takes it.

    A partition missing from ``start`` begins at its earliest record.
    """
    return json.dumps({topic: {str(p): (start or {}).get(p, EARLIEST) for p in range(partitions)}})


def chat_records(records: DataFrame) -> DataFrame:
    """Broker records (partition, offset, timestamp, value, ...) in the form of landed chat records."""
    return records.select(F.col("partition").cast("int").alias("topic_partition"),
                          F.col("offset").cast("bigint").alias("topic_offset"),
                          F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, partitions: int,
               start: dict[int, int] | None = None) -> DataFrame:
    """The topic as a stream of chat records; needs Spark's Kafka connector on the class path."""
    return chat_records(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                        .option("subscribe", topic)
                        .option("startingOffsets", starting_offsets(topic, partitions, start)).load())
