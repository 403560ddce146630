"""Daily health of topics: volume, rejects, deletions, producer retries and late records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.decode import rejects

COUNTS = ["records", "rejects", "deletions", "repeats", "late"]
LATE_HOURS = 24
# Offsets of a topic partition that one task goes through in order.
OFFSETS = 1 << 16


def _late(log: DataFrame) -> DataFrame:
    """Records more than LATE_HOURS behind the newest one at a smaller offset of their partition."""
    rows = log.select("topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / OFFSETS).alias("range"))
    in_range = Window.partitionBy("partition", "range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    by_range = Window.partitionBy("partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("partition", "range").agg(F.max("timestamp").alias("newest"))
              .select("partition", "range", F.max("newest").over(by_range).alias("before")))
    newest = F.greatest(F.col("so_far"), F.col("before"))  # nulls count for nothing
    return (rows.withColumn("so_far", F.max("timestamp").over(in_range)).join(before, ["partition", "range"])
            .where(F.col("timestamp") < newest - F.expr(f"INTERVAL {LATE_HOURS} HOURS")))


def _daily(rows: DataFrame, time: str, **counts: Column) -> DataFrame:
    """One row per topic and UTC day with the given counts, the others 0."""
    return rows.groupBy("topic", F.to_date(time).alias("day")).agg(
        *[counts.get(name, F.lit(0)).cast("long").alias(name) for name in COUNTS])


def topic_health(logs: list[tuple[DataFrame, Callable[..., DataFrame]]]) -> DataFrame:
    """Counts per topic and UTC day over topic tables, each given with its decoder.

    repeats are records whose key, value and time equal those of a record at a
    smaller offset of their partition, as retries leave them. A record counts
    in every column that fits it.
    """
    parts = []
    for log, decoder in logs:
        same = log.groupBy("topic", "partition", "key", F.sha2("value", 256), "timestamp").agg(
            F.count("*").alias("copies"))
        parts += [
            _daily(log, "timestamp", records=F.count("*"), deletions=F.count_if(F.col("value").isNull())),
            _daily(same.where("copies > 1"), "timestamp", repeats=F.sum(F.col("copies") - 1)),
            _daily(_late(log), "timestamp", late=F.count("*")),
            _daily(rejects(decoder(log, raw=True)), "ts", rejects=F.count("*")),
        ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("topic", "day").agg(*[F.sum(name).alias(name) for name in COUNTS])
