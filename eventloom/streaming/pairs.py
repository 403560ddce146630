"""Matching orders and payments continuously within the 5-minute window.

This is Spark's native stream-stream interval join: both sides carry a
watermark of 24 hours (the grace period), the join condition bounds event
times, so Spark keeps each side's rows in its state store only until no row
of the other side can still match, and drops input rows that arrive behind
the watermark, counting them in the query progress.

The paid-orders stream is two queries linked by a table: the enrichment
query (as-of profile, current discount, pricing) writes priced orders per
micro-batch; the matching query reads them as a stream, joins PAID payments
and publishes each micro-batch to the paid-orders topic under its batch id.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators import records
from eventloom.operators.decode import decode_orders, decode_payments
from eventloom.plans import orders as plan
from eventloom.session import empty_frame, one_row_frame, path_exists
from eventloom.streaming.runner import BATCH_COLUMN, batch_path, for_each_batch, write_batch

GRACE = "24 hours"
GRACE_DELTA = dt.timedelta(hours=24)
PAYMENT_COLUMNS = ["partition", "offset", "order_key", "ts", "order_id", "status"]


def order_stream_by_id(order_stream: DataFrame) -> DataFrame:
    return records.orders_by_order_id(records.valid_orders(decode_orders(order_stream)))


def payment_stream(payment_stream_raw: DataFrame) -> DataFrame:
    return (decode_payments(payment_stream_raw)
            .where(F.col("valid") & F.col("order_key").isNotNull()).select(*PAYMENT_COLUMNS))


def pair_stream(orders_by_id: DataFrame, payments: DataFrame, paid_only: bool = False) -> DataFrame:
    """The interval join of two streams, with watermarks bounding its state."""
    o = orders_by_id.withWatermark("ts", GRACE)
    p = payments.withWatermark("ts", GRACE)
    if paid_only:
        return plan.match_paid_by_id(o, p, bucketed=False)
    return plan.order_payment_pairs(o, p, bucketed=False)


def run_pairs(spark: SparkSession, order_stream: DataFrame, payment_stream_raw: DataFrame,
              out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write every matched (order, payment) pair of each micro-batch to ``out_dir``."""
    pairs = pair_stream(order_stream_by_id(order_stream), payment_stream(payment_stream_raw))
    return for_each_batch(pairs, lambda df, batch_id: write_batch(df, out_dir, batch_id), checkpoint)


def run_paid_orders(spark: SparkSession, priced_stream: DataFrame, payment_stream_raw: DataFrame,
                    out_dir: str, topic_dir: str, checkpoint: str) -> StreamingQuery:
    """Match priced orders with PAID payments and publish every micro-batch.

    The pairs are written per batch first, then published under a segment
    named by the batch id: a batch replayed after a stop between the two is
    published once.
    """
    by_id = records.orders_by_order_id(priced_stream.select(*records.ORDER_COLUMNS))
    paid = pair_stream(by_id, payment_stream(payment_stream_raw), paid_only=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)
        written = spark.read.parquet(batch_path(out_dir, batch_id))
        plan.publish_paid_orders(spark, written, topic_dir, f"stream-batch-{batch_id}")

    return for_each_batch(paid, handle, checkpoint)


def write_progress(spark: SparkSession, query: StreamingQuery, path: str, dropped: int) -> None:
    """Record the rows a query dropped as late next to its output."""
    one_row_frame(spark, {"query": query.name or "query", "rows_dropped_by_watermark": dropped,
                          "last_progress": json.dumps(query.lastProgress or {}, default=str)}) \
        .write.mode("overwrite").json(path)


def late_records(spark: SparkSession, order_stream: DataFrame, payment_stream_raw: DataFrame,
                 marks_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Audit which order and payment records the streaming join drops as late.

    Mirrors the join's rule: the watermark applied to micro-batch N is the
    smallest, over the sides seen so far, of (greatest event time of that
    side in batches before N) minus the grace period; a record with an event
    time at or before it is dropped. Per batch, the greatest event time of
    each side is kept in a small marks table.
    """
    orders = order_stream_by_id(order_stream).select(
        F.lit("order").alias("side"), "partition", "offset", F.col("order_key").alias("order_id"), "ts")
    payments = payment_stream(payment_stream_raw).select(
        F.lit("payment").alias("side"), "partition", "offset", F.col("order_key").alias("order_id"), "ts")
    both = orders.unionByName(payments)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            marks = _marks_before(spark, marks_dir, batch_id)
            # One scalar: the smallest per-side mark, over a table of two rows per batch.
            mark = marks.groupBy("side").agg(F.max("max_ts").alias("m")).agg(F.min("m").alias("m")).first()
            watermark = mark["m"] - GRACE_DELTA if mark and mark["m"] else None
            late = batch.where(F.col("ts") <= F.lit(watermark)) if watermark else batch.where(F.lit(False))
            write_batch(late.select("side", "partition", "offset", "order_id", "ts",
                                    F.lit(watermark).cast("timestamp").alias("watermark")),
                        out_dir, batch_id)
            write_batch(batch.groupBy("side").agg(F.max("ts").alias("max_ts")), marks_dir, batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(both, handle, checkpoint)


def _marks_before(spark: SparkSession, marks_dir: str, batch_id: int) -> DataFrame:
    if not path_exists(spark, marks_dir):
        return empty_frame(spark, "side string, max_ts timestamp")
    return (spark.read.parquet(marks_dir).where(F.col(BATCH_COLUMN) < batch_id)
            .select("side", "max_ts"))
