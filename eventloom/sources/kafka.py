"""Kafka topics as envelope DataFrames, for clusters that have Spark's Kafka
connector (``spark-sql-kafka``) on the classpath.

Spark's Kafka source already yields the envelope columns the decoders expect
(key, value, topic, partition, offset, timestamp), so every operator works on
a live topic unchanged. A consumer group's position is the streaming query's
checkpoint: use one checkpoint folder per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.topics import ENVELOPE_COLUMNS


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream (or, with ``streaming=False``, a bounded batch read)."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*ENVELOPE_COLUMNS)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send records (key and value bytes) to a topic; the broker assigns offsets.

    Kafka writes are at least once: a retried batch can send a record twice,
    which is why file-backed topics in this library use committed segments.
    """
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
