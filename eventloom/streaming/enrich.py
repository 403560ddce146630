"""Point-in-time enrichment of the order stream, as both topics arrive.

Each user's profile history is keyed state in the query's checkpoint, kept
without expiry: a micro-batch reads and extends only the histories of its own
users. An order gets the profile current at its time among all records up to
and including its own micro-batch. A profile that arrives later than an order
it precedes never changes that order's emitted row, and output is never
retracted.

The state is a streaming aggregation, so no Python runs per user. It hands the
histories of a micro-batch's users to the as-of join of the batch job, which
spreads a user with very many orders over several tasks.

The discount table, when used, is recomputed from the discount topic at the
start of every micro-batch, so a discount change affects only orders of later
micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators import changelog
from eventloom.operators.decode import decode_discounts, decode_profiles
from eventloom.plans import orders as plan
from eventloom.streaming.runner import run_available, write_batch


def profile_histories(order_stream: DataFrame, profile_stream: DataFrame) -> DataFrame:
    """The stream of (user_key, versions): all profile records so far of every user with a new record."""
    version = F.struct("ts", "offset", "partition", "is_delete", "profile")
    changes = (decode_profiles(profile_stream).where(F.col("valid") & F.col("user_key").isNotNull())
               .select("user_key", version.alias("version")))
    # An order adds no version, but calls up its user's history.
    users = (order_stream.where(F.col("key").isNotNull() & F.col("value").isNotNull())
             .select(F.col("key").cast("string").alias("user_key")))
    return (changes.unionByName(users, allowMissingColumns=True)
            .groupBy("user_key").agg(F.collect_list("version").alias("versions")))


def orders_and_histories(order_stream: DataFrame, profile_stream: DataFrame) -> DataFrame:
    """The stream of valid keyed orders, and of the profile histories of their users; orders have null ``versions``."""
    return plan.keyed_orders(order_stream).unionByName(
        profile_histories(order_stream, profile_stream), allowMissingColumns=True)


def orders_with_profile(batch: DataFrame) -> DataFrame:
    """The orders of a micro-batch of ``orders_and_histories`` with the profile current at their time.

    Orders without one are left out.
    """
    profiles = batch.where(F.col("versions").isNotNull()).select("user_key", F.lit(True).alias("valid"), F.inline("versions"))
    return plan.orders_with_profile(batch.where(F.col("versions").isNull()).drop("versions"), profiles)


def enrich_stream(spark: SparkSession, order_stream: DataFrame, profile_stream: DataFrame, out_dir: str,
                  checkpoint: str, discounts: Callable[[], DataFrame] | None = None,
                  price: bool = False) -> StreamingQuery:
    """Write each micro-batch's enriched orders to ``out_dir``.

    Without ``discounts`` the rows are orders with their profile; with it,
    orders with profile and factor, or, when ``price`` is set, discounted
    orders. ``discounts`` returns the discount topic's records as they are
    when called.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read several times below; the count runs every partition once, so that all state is kept.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            batch.count()
            enriched = orders_with_profile(batch)
            if discounts is not None:
                table = changelog.discount_table(decode_discounts(discounts()))
                enriched = plan.orders_with_discount(enriched, table)
                if price:
                    enriched = plan.discounted_orders(enriched)
            write_batch(enriched, out_dir, batch_id)
        finally:
            batch.unpersist()

    stream = orders_and_histories(order_stream, profile_stream)
    return run_available(spark, stream.writeStream.outputMode("update").foreachBatch(handle), checkpoint)
