"""Submitting crawl requests continuously as they arrive.

Every micro-batch runs the batch submission (validate, store, publish,
report) with the micro-batch id as its batch name. Store and publish are each
idempotent per batch name, so a micro-batch replayed after a stop, even one
between storing and publishing, finishes its work without writing any task
twice; outcomes are written per batch. A failed micro-batch raises, so the
query stops and the batch is retried on restart rather than skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators import crawl
from eventloom.plans import crawl as plan
from eventloom.streaming.runner import for_each_batch, write_batch


class BatchFailed(RuntimeError):
    """A micro-batch could not store or publish its tasks."""


def submit_stream(spark: SparkSession, request_stream: DataFrame, store_base: DataFrame,
                  store_dir: str, topic_dir: str, topic_before: DataFrame | None,
                  outcomes_dir: str, checkpoint: str) -> StreamingQuery:
    validated = crawl.validate_requests(request_stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            outcomes = plan.submit(spark, batch, store_base, store_dir, topic_dir, topic_before,
                                   f"stream-batch-{batch_id}")
            failed = outcomes.where(F.col("status") == 500).limit(1).collect()
            if failed:
                raise BatchFailed(failed[0]["message"])
            write_batch(outcomes, outcomes_dir, batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(validated, handle, checkpoint)
