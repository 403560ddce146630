"""Continuous ingest of a topic into a typed table and a rejects table.

Each micro-batch is decoded once and written to its own batch folder,
partitioned by ``valid``; its invalid rows are then copied to the rejects
table. Both writes replace the batch's folder, so a batch replayed after a
stop or failure is written again, not twice. Late rows are ingested like any
other: nothing here depends on event time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators.decode import rejects
from eventloom.sources.ingest import write_decoded
from eventloom.streaming.runner import batch_path, for_each_batch, write_batch


def ingest_stream(spark: SparkSession, stream: DataFrame, decoder: Callable[..., DataFrame],
                  typed_dir: str, rejects_dir: str, checkpoint: str) -> StreamingQuery:
    """Decode a topic stream into ``typed_dir`` (by batch and validity) and ``rejects_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch_path(typed_dir, batch_id)
        write_decoded(decoder(batch, raw=True), out)
        invalid = spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean")).where(~F.col("valid"))
        write_batch(rejects(invalid), rejects_dir, batch_id)

    return for_each_batch(stream, handle, checkpoint)


def read_ingested(spark: SparkSession, typed_dir: str, columns: list[str]) -> DataFrame:
    """The valid rows of a continuously ingested topic."""
    df = spark.read.parquet(typed_dir).withColumn("valid", F.col("valid").cast("boolean"))
    return df.where(F.col("valid")).select(*columns)
