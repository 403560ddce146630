"""Tables that a job writes to the shared folder to cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.session import new_run_dir


class Scratch:
    """A fresh folder below the cluster's shared folder for one run of an operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.dir = new_run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back: a lost executor never repeats the work before it."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
