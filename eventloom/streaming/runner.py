"""Running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventloom.session import path_exists

BATCH_COLUMN = "batch_id"


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Write one micro-batch's rows to its own sub-folder, exactly once.

    A batch folder becomes visible only when its write commits. A replayed
    micro-batch (same id, same input) whose folder is already committed is
    not written again, so readers, including streams that read the folder,
    never see its rows twice; a folder left by a failed try is overwritten.
    The replayed batch is still executed (into a no-op sink) so that stateful
    operators in its plan commit their state for the batch. Returns whether
    the batch was written now.
    """
    path = batch_path(folder, batch_id)
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def run_available(spark: SparkSession, writer, checkpoint: str) -> StreamingQuery:
    """Run a stream writer over everything available now, then stop.

    Progress (offsets, state) is kept in ``checkpoint``: a later run with the
    same checkpoint resumes where this one ended.

    Every shuffle partition of a stateful query has its own state stores, which
    are opened and committed in each micro-batch even if they get no rows. A
    new query therefore has no more of them than the cluster has cores; their
    number is kept in the checkpoint.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        # The query takes a copy of the settings when it starts.
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    return query


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint: str) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` over everything available now."""
    return run_available(stream.sparkSession, stream.writeStream.foreachBatch(handler), checkpoint)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows a query's stateful operators dropped as late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
