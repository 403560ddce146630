"""The current-profile table maintained from the profile changelog stream.

A streaming aggregation keeps, per user, the latest valid record by
(offset, partition) in the state store (checkpointed, never expired) and
emits, in update mode, the new value of every key a micro-batch changed. A
deletion is emitted as a null profile. The emitted changes are appended per
batch; the snapshot is the last change per user without the deletions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators.changelog import latest_by_key
from eventloom.operators.decode import decode_profiles
from eventloom.streaming.runner import BATCH_COLUMN, run_available, write_batch

CHANGE_COLUMNS = ["user_id", "profile", "partition", "offset", "ts"]


def profile_changes(profile_stream: DataFrame) -> DataFrame:
    """Streaming aggregation of the changelog: one changing row per user."""
    decoded = decode_profiles(profile_stream).where(F.col("valid") & F.col("user_key").isNotNull())
    latest = latest_by_key(decoded, ["user_key"], ["offset", "partition"],
                           ["is_delete", "profile", "partition", "offset", "ts"])
    return latest.select(
        F.col("user_key").alias("user_id"),
        F.when(~F.col("is_delete"), F.col("profile")).alias("profile"),
        "partition", "offset", "ts")


def maintain_profile_table(spark: SparkSession, profile_stream: DataFrame, changes_dir: str,
                           checkpoint: str) -> StreamingQuery:
    """Run the changelog aggregation and append each micro-batch's changes."""
    changes = profile_changes(profile_stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes_dir, batch_id)

    return run_available(spark, changes.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def snapshot(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The table as of the last change: latest change per user, deletions removed."""
    changes = spark.read.parquet(changes_dir)
    last = latest_by_key(changes, ["user_id"], [BATCH_COLUMN], CHANGE_COLUMNS[1:])
    return last.where(F.col("profile").isNotNull()).select(*CHANGE_COLUMNS)
