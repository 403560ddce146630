"""Daily speed statistics and speeding notices from the car-speed stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventloom.operators.changelog import latest_by_key
from eventloom.operators.decode import decode_speeds
from eventloom.streaming.runner import BATCH_COLUMN, for_each_batch, run_available, write_batch

DAY_COLUMNS = ["readings", "avg_speed", "min_speed", "max_speed"]
SPEED_LIMIT = 80
NOTICE = "partition int, offset long, car_id int, ts long, speed int"


def readings(speed_stream: DataFrame) -> DataFrame:
    """Valid readings with a speed; speeds aren't range-checked."""
    return decode_speeds(speed_stream).where(F.col("valid") & F.col("speed").isNotNull())


def maintain_daily_speeds(spark: SparkSession, speed_stream: DataFrame, changes_dir: str,
                          checkpoint: str) -> StreamingQuery:
    """Keep one row per car and UTC day, and append each micro-batch's changed rows.

    The sums are kept without expiry, so a reading corrects its own day however
    late it arrives. A micro-batch replayed after a stop is written once.
    """
    daily = readings(speed_stream).groupBy("car_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"),
        F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed"))
    write = lambda batch, batch_id: write_batch(batch, changes_dir, batch_id)
    return run_available(spark, daily.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def daily_speeds(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The statistics as of the last micro-batch: the newest row of every car and day."""
    changes = spark.read.parquet(changes_dir)
    return latest_by_key(changes, ["car_id", "day"], [BATCH_COLUMN], DAY_COLUMNS).select("car_id", "day", *DAY_COLUMNS)


class SpeedingCar(StatefulProcessor):
    """Follows one car's readings in a topic partition and reports when it starts to speed."""

    def __init__(self, limit: int):
        self._limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._last = handle.getValueState("last", "ts long, speeding boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(rows).sort_values("offset")
        latest, speeding = self._last.get() if self._last.exists() else (np.iinfo(np.int64).min, False)
        newest = np.maximum(np.maximum.accumulate(frame["ts"].to_numpy()), latest)
        frame = frame[frame["ts"].to_numpy() >= newest]  # others are out of date
        if frame.empty:
            return
        above = frame["speed"].to_numpy() > self._limit
        self._last.update((int(newest[-1]), bool(above[-1])))
        yield frame[above & ~np.append(bool(speeding), above[:-1])]

    def close(self) -> None:
        pass


def notify_drivers(spark: SparkSession, speed_stream: DataFrame, notices_dir: str, checkpoint: str,
                   limit: int = SPEED_LIMIT) -> StreamingQuery:
    """Write one notice each time a car goes above ``limit``, and none while it stays there.

    Each topic partition is followed in offset order; a reading older than one
    before it is skipped.
    """
    notices = (readings(speed_stream).withColumn("ts", F.unix_micros("ts"))
               .select("partition", "offset", "car_id", "ts", "speed").groupBy("partition", "car_id")
               .transformWithStateInPandas(SpeedingCar(limit), NOTICE, "Append", "None")
               .withColumn("ts", F.timestamp_micros("ts"))
               .withColumn("msg", F.format_string(f"Please slow down: %d is above the limit of {limit}", "speed")))
    return for_each_batch(notices, lambda batch, batch_id: write_batch(batch, notices_dir, batch_id), checkpoint)
