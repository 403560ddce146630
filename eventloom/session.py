"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings every job relies on. Duplicate JSON keys must keep the last value
# (as the record codecs do), times are UTC, and AQE re-plans joins at runtime:
# it splits skewed partitions and turns a join into a broadcast only once the
# materialised side is known to be small.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state that never expires is kept on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Late rows are counted from the progress of all micro-batches of a run.
    "spark.sql.streaming.numRecentProgressUpdates": "100000",
}


def build_session(app_name: str = "eventloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs need.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode it is the memory of every task too.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    Jobs write their state, stores and published topics below it. When it is
    unset and the session runs in local mode (tests, a laptop), a fresh local
    folder is created and registered as the checkpoint folder. On a cluster an
    unset folder is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="eventloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, below the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_size(spark: SparkSession, path: str) -> int:
    """Bytes stored below a path, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(conf).getContentSummary(hpath).getLength())


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema``, built in the JVM (no Python workers)."""
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def one_row_frame(spark: SparkSession, values: dict) -> DataFrame:
    """A one-row DataFrame of literal values, built in the JVM."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
