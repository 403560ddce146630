"""Consumer groups over topic tables: positions, delivery, commits and lag.

A group's position on a topic partition is the offset of the next record to
read. Positions come from a commit log: the initial commit table plus the
commits a job appends (one file per commit, never rewritten). The latest
commit by time wins, even when it rewinds.

Delivering joins the topic with the group's positions, a table of at most one
row per topic partition, which is therefore safe to replicate to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.changelog import consumer_positions
from eventloom.session import empty_frame, path_exists
from eventloom.sources.tables import CONSUMER_OFFSETS

COMMIT_COLUMNS = [f.name for f in CONSUMER_OFFSETS.fields]


def read_commits(spark: SparkSession, base: DataFrame, commits_dir: str | None) -> DataFrame:
    """The commit log: the initial commits plus those appended by jobs."""
    commits = base.select(*COMMIT_COLUMNS)
    if commits_dir and path_exists(spark, commits_dir):
        commits = commits.unionByName(spark.read.schema(CONSUMER_OFFSETS).parquet(commits_dir))
    return commits


def group_positions(positions: DataFrame, group: str, topic: str) -> DataFrame:
    """(partition, committed_offset) of one group on one topic."""
    return positions.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "partition", "committed_offset")


def unread(log: DataFrame, positions: DataFrame, group: str, topic: str) -> DataFrame:
    """Records at or after the group's position in their partition.

    A partition without a position, or an unknown group, starts at the
    beginning; a rewound position redelivers.
    """
    mine = F.broadcast(group_positions(positions, group, topic))
    return (log.join(mine, "partition", "left")
               .where(F.col("offset") >= F.coalesce(F.col("committed_offset"), F.lit(0)))
               .drop("committed_offset"))


def commit(spark: SparkSession, delivered: DataFrame, commits_dir: str, group: str, topic: str,
           metadata: str | None = None) -> None:
    """Append the group's new positions: one past the greatest delivered offset per partition."""
    new = delivered.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
    rows = new.select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(metadata).cast("string").alias("metadata"))
    rows.write.mode("append").parquet(commits_dir)


# Offsets per histogram bucket when counting unread records.
LAG_BUCKET = 1 << 20


def lag(positions: DataFrame, logs: dict[str, DataFrame], bucket: int = LAG_BUCKET) -> DataFrame:
    """Unread records per group and topic partition, for the topics in ``logs``.

    One row per position on those topics, plus one (committed_offset null,
    lag = every record) for each partition of a topic on which a group has
    committed elsewhere but not there. end_offset is the partition's greatest
    offset plus one. Offsets have gaps, so lag counts records.

    The count is exact without pairing every record with every group: a
    histogram of records per (partition, offset bucket) answers the whole
    buckets after a position, and only the records of the position's own
    bucket are compared with it (a replicated probe of at most groups x
    partitions positions).
    """
    spark = positions.sparkSession
    records = None
    for topic, log in logs.items():
        part = log.select(F.lit(topic).alias("topic"), "partition", "offset")
        records = part if records is None else records.unionByName(part)
    if records is None:
        return empty_frame(spark, "group_id string, topic string, partition int, "
                                  "committed_offset bigint, end_offset bigint, lag bigint")
    records = records.withColumn("_b", F.floor(F.col("offset") / F.lit(bucket)))
    hist = records.groupBy("topic", "partition", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("offset").alias("_max"))
    stats = hist.groupBy("topic", "partition").agg(
        (F.max("_max") + 1).alias("end_offset"), F.sum("_n").alias("_records"))
    known = positions.where(F.col("topic").isin(list(logs))).select(
        "group_id", "topic", "partition", "committed_offset")
    groups = known.select("group_id", "topic").distinct()
    missing = (groups.join(stats.select("topic", "partition"), "topic")
               .join(known, ["group_id", "topic", "partition"], "left_anti")
               .select("group_id", "topic", "partition", F.lit(None).cast("long").alias("committed_offset")))
    wanted = known.unionByName(missing)
    committed = (wanted.where(F.col("committed_offset").isNotNull())
                 .withColumn("_pb", F.floor(F.col("committed_offset") / F.lit(bucket))))
    whole_buckets = (committed.join(hist, ["topic", "partition"])
                     .where(F.col("_b") > F.col("_pb"))
                     .groupBy("group_id", "topic", "partition").agg(F.sum("_n").alias("_after")))
    # Positions are at most groups x partitions rows, so they are replicated;
    # a record meets only the positions whose bucket is its own.
    probe = F.broadcast(committed.withColumnRenamed("_pb", "_b"))
    in_bucket = (records.join(probe, ["topic", "partition", "_b"])
                 .where(F.col("offset") >= F.col("committed_offset"))
                 .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("_within")))
    result = (wanted.join(stats, ["topic", "partition"], "left")
              .join(whole_buckets, ["group_id", "topic", "partition"], "left")
              .join(in_bucket, ["group_id", "topic", "partition"], "left"))
    lag_col = (F.when(F.col("committed_offset").isNull(), F.coalesce(F.col("_records"), F.lit(0)))
                .otherwise(F.coalesce(F.col("_after"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))))
    return result.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                         lag_col.cast("long").alias("lag"))


def positions_from(spark: SparkSession, base: DataFrame, commits_dir: str | None) -> DataFrame:
    return consumer_positions(read_commits(spark, base, commits_dir))
