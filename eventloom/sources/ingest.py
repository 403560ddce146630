"""Ingest decoded topics into typed tables and a shared rejects table.

A decoder runs once per record: its output (with the raw bytes kept only for
records that did not decode) is written as one table partitioned by
``valid``. Downstream stages read the typed rows with a partition filter, and
the rejects table is filled from the ``valid=false`` partition alone, so the
JSON checks are never evaluated twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.decode import rejects

REJECT_COLUMNS = ["topic", "partition", "offset", "raw_key", "raw_value", "ts", "reason"]


def write_decoded(decoded_raw: DataFrame, out_dir: str) -> None:
    """Write a decoder's output (run with ``raw=True``) partitioned by ``valid``.

    Raw bytes are dropped for valid records: the typed columns hold them. A
    file without rows keeps the schema when no record was decoded.
    """
    slim = decoded_raw.select(*[
        F.when(~F.col("valid"), F.col(c)).alias(c) if c in ("raw_key", "raw_value") else F.col(c)
        for c in decoded_raw.columns
    ])
    slim.write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    slim.drop("valid").limit(0).write.mode("append").parquet(f"{out_dir}/valid=true")


def _read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read an ingested topic; the ``valid`` partition column is typed back to boolean."""
    return spark.read.parquet(out_dir).withColumn("valid", F.col("valid").cast("boolean"))


def read_decoded(spark: SparkSession, out_dir: str, columns: list[str],
                 valid_only: bool = False) -> DataFrame:
    """The typed rows of an ingested topic, in the given column order."""
    df = _read(spark, out_dir)
    if valid_only:
        df = df.where(F.col("valid"))
    return df.select(*columns)


def read_ingested_invalid(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid records of an ingested topic, raw bytes included."""
    return _read(spark, out_dir).where(~F.col("valid"))


def write_rejects(spark: SparkSession, out_dir: str, rejects_dir: str) -> None:
    """Write an ingested topic's invalid records to the rejects table.

    The table is partitioned by topic and each topic's partition is replaced
    as a whole, so rerunning an ingest never duplicates its rejects.
    """
    (rejects(read_ingested_invalid(spark, out_dir))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").parquet(rejects_dir))


def read_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return spark.read.parquet(rejects_dir).select(*REJECT_COLUMNS)
