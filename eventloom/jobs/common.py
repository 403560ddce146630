"""Helpers shared by the jobs: run folders and ingested topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventloom.session import apply_settings, new_run_dir, path_size
from eventloom.operators.decode import rejects
from eventloom.sources.ingest import read_decoded, read_ingested_invalid, write_decoded, write_rejects
from eventloom.sources.tables import read_table, table_path

# Inputs smaller than this are not worth a shuffle to spread them.
SPREAD_MIN_BYTES = 1 << 20


class Run:
    """One run of a job: its session, input folder and private output folder.

    What a job must remember (commits, stores, topics) lies in ``state_dir``: a
    later run with the same folder carries on where this one ended. Without one
    the run starts from nothing and keeps its state in its own folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, state_dir: str | None = None):
        apply_settings(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.dir = new_run_dir(spark, job)
        self.state_dir = (state_dir or self.dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table, spread over all cores if it is split too coarsely.

        Parquet splits by row group, so a file of a few megabytes may arrive
        as one or two partitions, while decoding it costs about a second of
        CPU per megabyte. Such an input is spread round-robin over the cores
        first. Tiny tables, and large inputs that already have a split per
        core, are read as they are, without a shuffle.
        """
        df = read_table(self.spark, self.tables_dir, name)
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores and \
                path_size(self.spark, table_path(self.tables_dir, name)) >= SPREAD_MIN_BYTES:
            df = df.repartition(cores)
        return df

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def state(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def ingest(self, name: str, decoder: Callable[..., DataFrame],
               rejects: bool = True) -> str:
        """Decode topic table ``name`` once into a typed table; returns its folder."""
        out = self.path(f"typed/{name}")
        write_decoded(decoder(self.table(name), raw=True), out)
        if rejects:
            write_rejects(self.spark, out, self.path("rejects"))
        return out

    def write_rejects_of(self, folders: list[str]) -> None:
        """Write the invalid records of several ingested topics to the rejects table in one job."""
        every = None
        for folder in folders:
            invalid = rejects(read_ingested_invalid(self.spark, folder))
            every = invalid if every is None else every.unionByName(invalid)
        if every is not None:
            (every.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("topic").parquet(self.path("rejects")))

    def typed(self, folder: str, columns: list[str], valid_only: bool = False) -> DataFrame:
        return read_decoded(self.spark, folder, columns, valid_only=valid_only)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
