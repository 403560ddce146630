"""Streaming jobs over a tables folder.

Each job reads its topics as file streams of the tables folder (a Kafka
source with the same envelope columns plugs into the same functions), runs
every query until the available input is consumed, and returns the table
its sink wrote. Checkpoints live in the run folder, so calling the library
functions again with the same folders resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.common import Run
from eventloom.operators import records
from eventloom.operators.decode import decode_orders, decode_payments
from eventloom.sources import topics
from eventloom.sources.tables import read_table, read_table_stream
from eventloom.streaming import consumers as stream_consumers
from eventloom.streaming import crawl as stream_crawl
from eventloom.streaming import enrich, ingest, pairs, speeds, tables
from eventloom.streaming.runner import BATCH_COLUMN, dropped_by_watermark

PAYMENT_COLUMNS = ["partition", "offset", "order_key", "ts", "order_id", "status"]
PAIR_COLUMNS = ["order_partition", "order_offset", "payment_partition", "payment_offset", "order_id",
                "order_ts", "payment_ts", "status", "ts"]
PAID_COLUMNS = ["order_partition", "order_offset", "payment_partition", "payment_offset", "order_id",
                "user_id", "products", "amount", "ts"]


class StreamRun(Run):
    def stream(self, name: str) -> DataFrame:
        return read_table_stream(self.spark, self.tables_dir, name)

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def batches(self, name: str, columns: list[str]) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).drop(BATCH_COLUMN).select(*columns)


def orders_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously ingest the orders topic into typed and rejects tables."""
    run = StreamRun(spark, tables_dir, "orders_ingest_stream")
    ingest.ingest_stream(spark, run.stream("order_log"), decode_orders, run.path("typed"),
                         run.path("rejects"), run.checkpoint("ingest"))
    return ingest.read_ingested(spark, run.path("typed"), records.ORDER_COLUMNS)


def payments_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously ingest the payments topic into typed and rejects tables."""
    run = StreamRun(spark, tables_dir, "payments_ingest_stream")
    ingest.ingest_stream(spark, run.stream("payment_log"), decode_payments, run.path("typed"),
                         run.path("rejects"), run.checkpoint("ingest"))
    return ingest.read_ingested(spark, run.path("typed"), PAYMENT_COLUMNS)


def profile_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the current-profile table from the changelog stream; returns the snapshot."""
    run = StreamRun(spark, tables_dir, "profile_table_stream")
    tables.maintain_profile_table(spark, run.stream("profile_log"), run.path("changes"),
                                  run.checkpoint("profiles"))
    return tables.snapshot(spark, run.path("changes"))


def orders_with_profile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the order stream with the profile current at each order's time."""
    run = StreamRun(spark, tables_dir, "orders_with_profile_stream")
    enrich.enrich_stream(spark, run.stream("order_log"), run.stream("profile_log"),
                         run.path("enriched"), run.checkpoint("enrich"))
    return run.batches("enriched", records.ORDER_COLUMNS + ["profile"])


def orders_with_discount_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders with the discount table as of each micro-batch's start."""
    run = StreamRun(spark, tables_dir, "orders_with_discount_stream")
    enrich.enrich_stream(spark, run.stream("order_log"), run.stream("profile_log"),
                         run.path("enriched"), run.checkpoint("enrich"),
                         discounts=lambda: read_table(spark, tables_dir, "discount_log"))
    return run.batches("enriched", records.ORDER_COLUMNS + ["profile", "factor"])


def order_payment_pairs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and payments matched continuously; late rows are counted."""
    run = StreamRun(spark, tables_dir, "order_payment_pairs_stream")
    query = pairs.run_pairs(spark, run.stream("order_log"), run.stream("payment_log"),
                            run.path("pairs"), run.checkpoint("pairs"))
    pairs.write_progress(spark, query, run.path("progress"), dropped_by_watermark(query))
    return run.batches("pairs", PAIR_COLUMNS)


def late_payments_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and payment records the streaming join drops behind its watermark."""
    run = StreamRun(spark, tables_dir, "late_payments_dropped")
    pairs.late_records(spark, run.stream("order_log"), run.stream("payment_log"),
                       run.path("marks"), run.path("late"), run.checkpoint("late"))
    return run.batches("late", ["side", "partition", "offset", "order_id", "ts", "watermark"])


def paid_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order job as two streaming queries; paid orders are published per micro-batch."""
    run = StreamRun(spark, tables_dir, "paid_orders_stream")
    run_paid_orders_stream(spark, run.stream("order_log"), run.stream("profile_log"),
                           run.stream("payment_log"),
                           lambda: read_table(spark, tables_dir, "discount_log"), run.dir)
    return run.batches("paid", PAID_COLUMNS)


def run_paid_orders_stream(spark: SparkSession, order_stream: DataFrame, profile_stream: DataFrame,
                           payment_stream: DataFrame, discounts, work_dir: str) -> int:
    """Run both queries of the streaming order job over what is available.

    The enrichment query writes priced orders per batch to ``priced``; the
    matching query reads them as a stream, writes paid orders to ``paid`` and
    publishes them to ``topics/paid-orders``. Returns rows dropped as late.
    """
    enrich.enrich_stream(spark, order_stream, profile_stream, f"{work_dir}/priced",
                         f"{work_dir}/checkpoints/enrich",
                         discounts=discounts, price=True)
    priced_schema = spark.read.parquet(f"{work_dir}/priced").schema
    priced_stream = spark.readStream.schema(priced_schema).parquet(f"{work_dir}/priced")
    query = pairs.run_paid_orders(spark, priced_stream, payment_stream, f"{work_dir}/paid",
                                  f"{work_dir}/topics/paid-orders", f"{work_dir}/checkpoints/match")
    dropped = dropped_by_watermark(query)
    pairs.write_progress(spark, query, f"{work_dir}/progress", dropped)
    return dropped


def paid_orders_topic(spark: SparkSession, work_dir: str) -> DataFrame:
    return topics.read_topic(spark, f"{work_dir}/topics/paid-orders")


def speed_consumer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the car-speed topic continuously for the speed-printer group."""
    run = StreamRun(spark, tables_dir, "speed_consumer_stream")
    stream_consumers.consume_speeds(spark, run.stream("speed_log"), run.table("consumer_offsets"),
                                    run.path("commits"), run.path("delivered"),
                                    run.checkpoint("consume"), "speed-printer")
    return run.batches("delivered", stream_consumers.SPEED_COLUMNS)


def car_speeds_by_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily speed statistics per car, kept up to date while readings arrive."""
    run = StreamRun(spark, tables_dir, "car_speeds_by_day_stream")
    speeds.maintain_daily_speeds(spark, run.stream("speed_log"), run.path("changes"), run.checkpoint("speeds"))
    return speeds.daily_speeds(spark, run.path("changes"))


def driver_notifications_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice each time a car goes above the speed limit."""
    run = StreamRun(spark, tables_dir, "driver_notifications_stream")
    speeds.notify_drivers(spark, run.stream("speed_log"), run.path("notices"), run.checkpoint("notices"))
    return run.batches("notices", ["partition", "offset", "car_id", "ts", "speed", "msg"])


def crawl_task_submit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit crawl requests continuously; returns the outcome of every request."""
    run = StreamRun(spark, tables_dir, "crawl_task_submit_stream")
    stream_crawl.submit_stream(spark, run.stream("crawl_requests"), run.table("task_store"),
                               run.path("store"), run.path("topics/submitted-crawl-tasks"),
                               run.table("task_log"), run.path("outcomes"), run.checkpoint("submit"))
    return run.batches("outcomes", ["request_id", "status", "message", "task_id"])
