"""Incremental maintenance of the current-profile table.

The stored table is split into buckets by user. A version of the table says,
for every bucket, which folder holds it; it also records, per topic partition,
the greatest offset merged. A bucket has, per user, the latest changelog record
merged so far (deletions kept as tombstones, so an older record arriving later
from another partition cannot resurrect a deleted user). A run

1. takes the changelog records above the merged offsets (a join with a table
   of at most one row per topic partition),
2. reduces them to the latest record per user, by (offset, partition),
3. reads and rewrites only the buckets of those users, keeping the later of
   the stored and the new record of each, and
4. commits the next version, in which all other buckets stay where they are.

A run that fails before the commit leaves the last version current, and a run
with no new records writes nothing. Splitting the changelog into any sequence
of runs therefore leaves the same rows as reducing it at once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.changelog import latest_by_key
from eventloom.operators.decode import decode_profiles
from eventloom.session import empty_frame, one_row_frame, path_exists

STATE_COLUMNS = ["user_id", "profile", "is_delete", "partition", "offset", "ts"]
STATE_SCHEMA = ("user_id string, profile string, is_delete boolean, partition int, "
                "offset bigint, ts timestamp")
OFFSETS_SCHEMA = "partition int, merged_offset bigint"
TABLE_COLUMNS = ["user_id", "profile", "partition", "offset", "ts"]
# Buckets of a new table; an existing one keeps its number.
BUCKETS = 64
NOTHING = {"version": 0, "buckets": 0, "folders": {}}


def _version_dir(store_dir: str, version: int) -> str:
    return f"{store_dir.rstrip('/')}/v={version:010d}"


def _current(spark: SparkSession, store_dir: str) -> dict:
    """The newest committed version: its number, the number of buckets, and the version that wrote each."""
    commits = f"{store_dir.rstrip('/')}/_commits"
    if not path_exists(spark, commits):
        return NOTHING
    top = spark.read.schema("version long, layout string").json(commits).orderBy(F.desc("version")).first()
    return json.loads(top["layout"]) if top else NOTHING


def current_version(spark: SparkSession, store_dir: str) -> int:
    """The number of the newest committed version; 0 means nothing merged yet."""
    return _current(spark, store_dir)["version"]


def _read_buckets(spark: SparkSession, store_dir: str, folders: dict[str, int]) -> DataFrame:
    if not folders:
        return empty_frame(spark, STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*[
        f"{_version_dir(store_dir, version)}/state/bucket={bucket}" for bucket, version in folders.items()])


def read_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored current-profile table (latest committed version), without tombstones."""
    state = _read_buckets(spark, store_dir, _current(spark, store_dir)["folders"])
    return state.where(~F.col("is_delete")).select(*TABLE_COLUMNS)


def _bucket(user: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def merge_changes(spark: SparkSession, profile_log: DataFrame, store_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the changelog records not merged yet; returns the table afterwards."""
    current = _current(spark, store_dir)
    version, buckets = current["version"] + 1, current["buckets"] or buckets
    target = _version_dir(store_dir, version)
    merged = (spark.read.schema(OFFSETS_SCHEMA).parquet(f"{_version_dir(store_dir, version - 1)}/offsets")
              if version > 1 else empty_frame(spark, OFFSETS_SCHEMA))
    # At most one row per topic partition: replicated to the scan's tasks.
    fresh = (profile_log.join(F.broadcast(merged), "partition", "left")
             .where(F.col("offset") > F.coalesce(F.col("merged_offset"), F.lit(-1)))
             .drop("merged_offset"))
    fresh_offsets = fresh.groupBy("partition").agg(F.max("offset").alias("merged_offset"))
    if fresh_offsets.isEmpty():
        return read_table(spark, store_dir)
    decoded = decode_profiles(fresh).where(F.col("valid") & F.col("user_key").isNotNull())
    latest_by_key(decoded, ["user_key"], ["offset", "partition"],
                  ["profile", "is_delete", "partition", "offset", "ts"]).select(
        F.col("user_key").alias("user_id"), "profile", "is_delete", "partition", "offset", "ts",
        _bucket(F.col("user_key"), buckets).alias("bucket")).write.mode("overwrite").parquet(f"{target}/changes")
    changes = spark.read.parquet(f"{target}/changes")
    # No more rows than there are buckets.
    touched = [str(row["bucket"]) for row in changes.select("bucket").distinct().collect()]
    old = _read_buckets(spark, store_dir, {b: v for b, v in current["folders"].items() if b in touched})
    if touched:
        both = old.unionByName(changes.drop("bucket"))
        (latest_by_key(both, ["user_id"], ["offset", "partition"], STATE_COLUMNS[1:]).select(*STATE_COLUMNS)
         .withColumn("bucket", _bucket(F.col("user_id"), buckets)).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/state"))
    offsets = (merged.unionByName(fresh_offsets).groupBy("partition")
               .agg(F.max("merged_offset").alias("merged_offset")))
    offsets.write.mode("overwrite").parquet(f"{target}/offsets")
    layout = {"version": version, "buckets": buckets, "folders": current["folders"] | dict.fromkeys(touched, version)}
    one_row_frame(spark, {"version": version, "layout": json.dumps(layout)}).write.mode("append").json(
        f"{store_dir.rstrip('/')}/_commits")
    return read_table(spark, store_dir)
