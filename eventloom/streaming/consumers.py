"""A consumer group reading the car-speed topic continuously.

The stream starts at the group's committed positions (records before them are
filtered out with a replicated table of at most one row per partition). Each
micro-batch is decoded and delivered to its own batch folder, then the
group's positions are committed; the query's checkpoint makes a restarted
run continue after the last finished batch, and a batch replayed after a stop
between delivery and commit is not delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators.decode import decode_speeds
from eventloom.sources import consumers
from eventloom.streaming.runner import batch_path, for_each_batch, write_batch

SPEED_COLUMNS = ["partition", "offset", "ts", "car_id", "speed", "valid"]


def consume_speeds(spark: SparkSession, speed_stream: DataFrame, base_commits: DataFrame,
                   commits_dir: str, delivered_dir: str, checkpoint: str, group: str,
                   topic: str = "car-speed") -> StreamingQuery:
    """Deliver the group's unread car-speed records batch by batch, committing after each."""
    positions = consumers.positions_from(spark, base_commits, commits_dir)
    pending = consumers.unread(speed_stream, positions, group, topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode_speeds(batch).select(*SPEED_COLUMNS), delivered_dir, batch_id)
        delivered = spark.read.parquet(batch_path(delivered_dir, batch_id))
        if not delivered.isEmpty():
            consumers.commit(spark, delivered, commits_dir, group, topic, f"stream batch {batch_id}")

    return for_each_batch(pending, handle, checkpoint)
