"""Jobs over the car-speed topic, consumer groups and the shared rejects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import jsontext as J
from eventloom.jobs.common import Run
from eventloom.operators import changelog
from eventloom.operators.decode import (decode_discounts, decode_orders, decode_payments,
                                        decode_profiles, decode_speeds, decode_tasks, rejects)
from eventloom.plans import health
from eventloom.sources import consumers, topics
from eventloom.sources.ingest import read_rejects

SPEED_TOPIC = "car-speed"
SPEED_GROUP = "speed-printer"
CLEAN_SPEED_TOPIC = "car-speed-clean"
CLEAN_SPEED_PARTITIONS = 4
SPEED_COLUMNS = ["partition", "offset", "ts", "car_id", "speed", "valid"]
LAG_TOPICS = {"car-speed": "speed_log", "submitted-crawl-tasks": "task_log"}

# DuckDB statements of what some of these jobs return, over the tables
# registered as views under their own names; the tests compare the jobs with them.
CONSUMER_POSITIONS_SQL = """
SELECT group_id, topic, "partition", committed_offset,
       timezone('UTC', committed_at) AS committed_at, metadata
FROM consumer_offsets
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY committed_at DESC, committed_offset DESC) = 1
"""

CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, topic, "partition", committed_offset FROM consumer_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
), logs AS (
  SELECT 'car-speed' AS topic, "partition", "offset" FROM speed_log
  UNION ALL
  SELECT 'submitted-crawl-tasks' AS topic, "partition", "offset" FROM task_log
), stats AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset, count(*) AS n FROM logs GROUP BY ALL
), known AS (
  SELECT * FROM pos WHERE topic IN ('car-speed', 'submitted-crawl-tasks')
), missing AS (
  SELECT g.group_id, s.topic, s."partition", CAST(NULL AS BIGINT) AS committed_offset
  FROM (SELECT DISTINCT group_id, topic FROM known) g JOIN stats s ON g.topic = s.topic
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.group_id = g.group_id AND k.topic = s.topic
                    AND k."partition" = s."partition")
), wanted AS (
  SELECT * FROM known UNION ALL SELECT * FROM missing
)
SELECT w.group_id, w.topic, w."partition", w.committed_offset, s.end_offset,
       CASE WHEN w.committed_offset IS NULL THEN coalesce(s.n, 0)
            ELSE (SELECT count(*) FROM logs l WHERE l.topic = w.topic AND l."partition" = w."partition"
                  AND l."offset" >= w.committed_offset) END AS lag
FROM wanted w LEFT JOIN stats s ON w.topic = s.topic AND w."partition" = s."partition"
"""

# Topic table and decoder of every topic whose undecodable records go to the
# shared rejects table.
DECODERS = {
    "order_log": decode_orders,
    "payment_log": decode_payments,
    "profile_log": decode_profiles,
    "discount_log": decode_discounts,
    "speed_log": decode_speeds,
    "task_log": decode_tasks,
}


def speeds_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car-speed records as typed car and speed rows."""
    run = Run(spark, tables_dir, "speeds_decode")
    folder = run.ingest("speed_log", decode_speeds)
    return run.typed(folder, SPEED_COLUMNS)


def decode_rejects(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every undecodable record of every topic, with its raw bytes, in one table.

    All six topics are decoded in one plan and written in one job. The table
    is partitioned by topic and each topic's partition is replaced whole on
    rerun, so reruns never duplicate a reject.
    """
    run = Run(spark, tables_dir, "decode_rejects", state_dir)
    every = None
    for name, decoder in DECODERS.items():
        invalid = rejects(decoder(run.table(name), raw=True))
        every = invalid if every is None else every.unionByName(invalid)
    (every.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").parquet(run.state("rejects")))
    return read_rejects(spark, run.state("rejects"))


def topic_health_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, rejects, deletions, retries and late records of every topic and day."""
    run = Run(spark, tables_dir, "topic_health_by_day")
    return health.topic_health([(run.table(name), decoder) for name, decoder in DECODERS.items()])


def consumer_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every topic partition."""
    run = Run(spark, tables_dir, "consumer_positions")
    return changelog.consumer_positions(run.table("consumer_offsets"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread records per group and partition of the car-speed and task topics."""
    run = Run(spark, tables_dir, "consumer_lag")
    positions = changelog.consumer_positions(run.table("consumer_offsets"))
    logs = {topic: run.table(table) for topic, table in LAG_TOPICS.items()}
    return consumers.lag(positions, logs)


def deliver_speeds(spark: SparkSession, speed_log: DataFrame, base_commits: DataFrame,
                   commits_dir: str, out_dir: str, group: str = SPEED_GROUP) -> DataFrame:
    """Deliver the records ``group`` has not read, then commit its new positions.

    Delivered rows are written before the commit, so a stop in between
    redelivers (at least once) and never skips.
    """
    positions = consumers.positions_from(spark, base_commits, commits_dir)
    pending = consumers.unread(speed_log, positions, group, SPEED_TOPIC)
    decode_speeds(pending).select(*SPEED_COLUMNS).write.mode("overwrite").parquet(out_dir)
    delivered = spark.read.parquet(out_dir)
    consumers.commit(spark, delivered, commits_dir, group, SPEED_TOPIC, "speed_consumer")
    return delivered


def speed_consumer(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Deliver unread car-speed records to the speed-printer group and commit.

    With a lasting ``state_dir`` the next call delivers only what arrived since.
    """
    run = Run(spark, tables_dir, "speed_consumer", state_dir)
    return deliver_speeds(spark, run.table("speed_log"), run.table("consumer_offsets"),
                          run.state("commits"), run.path("delivered"))


def speed_replay(spark: SparkSession, tables_dir: str, partition: int = 0,
                 start_offset: int = 0, count: int = 10) -> DataFrame:
    """Replay up to ``count`` car-speed records of one partition from an offset."""
    run = Run(spark, tables_dir, "speed_replay")
    window = topics.replay(run.table("speed_log"), partition, start_offset, count)
    return decode_speeds(window).select(*SPEED_COLUMNS)


def clean_speed_records(speeds: DataFrame) -> DataFrame:
    """Valid speeds as records keyed by ``{"value": car_id}`` with ``{"value": speed}`` values."""
    usable = speeds.where(F.col("valid") & F.col("speed").isNotNull())
    return usable.select(
        J.compact_json_bytes(F.struct(F.col("car_id").alias("value"))).alias("key"),
        J.compact_json_bytes(F.struct(F.col("speed").alias("value"))).alias("value"),
        F.col("ts").alias("timestamp"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
    )


def speed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid car speeds to a 4-partition topic keyed by car."""
    run = Run(spark, tables_dir, "speed_publish")
    speeds = run.typed(run.ingest("speed_log", decode_speeds, rejects=False), SPEED_COLUMNS)
    topic_dir = run.path("topics/car-speed-clean")
    topics.publish(spark, clean_speed_records(speeds), topic_dir, CLEAN_SPEED_TOPIC, "speed_publish",
                   CLEAN_SPEED_PARTITIONS, ["source_partition", "source_offset"])
    return topics.read_topic(spark, topic_dir)
