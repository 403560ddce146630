"""Jobs over the order, payment, profile and discount topics."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.jobs.common import Run
from eventloom.operators import changelog, merge, records
from eventloom.operators.decode import (decode_discounts, decode_orders, decode_payments,
                                        decode_profiles, strict)
from eventloom.plans import baskets
from eventloom.plans import orders as plan
from eventloom.sources import topics
from eventloom.sources.tables import read_table

ORDER_DECODED = ["partition", "offset", "user_key", "ts", "order_id", "user_id", "products",
                 "amount", "valid", "error"]
PAYMENT_DECODED = ["partition", "offset", "order_key", "ts", "order_id", "status", "valid", "error"]
PROFILE_DECODED = ["partition", "offset", "user_key", "ts", "profile", "is_delete", "valid"]
DISCOUNT_DECODED = ["partition", "offset", "profile_key", "ts", "profile", "factor", "is_delete", "valid"]
PAYMENT_COLUMNS = ["partition", "offset", "order_key", "ts", "order_id", "status"]

# DuckDB statements of what the profile-changelog jobs return, over the tables
# registered as views under their own names; the tests compare the jobs with them.
PROFILE_TABLE_SQL = """
WITH p AS (
  SELECT decode(key) AS user_key, value IS NULL AS is_delete, TRY(decode(value)) AS profile,
         "partition", "offset", "timestamp" AS ts
  FROM profile_log
  WHERE key IS NOT NULL AND (value IS NULL OR TRY(decode(value)) IS NOT NULL)
)
SELECT user_key AS user_id, profile, "partition", "offset", timezone('UTC', ts) AS ts
FROM p
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY "offset" DESC, "partition" DESC) = 1
   AND NOT is_delete
"""

PROFILE_VERSIONS_SQL = """
WITH p AS (
  SELECT decode(key) AS user_key, value IS NULL AS is_delete, TRY(decode(value)) AS profile,
         "partition", "offset", "timestamp" AS ts
  FROM profile_log
  WHERE key IS NOT NULL AND (value IS NULL OR TRY(decode(value)) IS NOT NULL)
), v AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_key ORDER BY ts, "offset", "partition") AS valid_to FROM p
)
SELECT user_key AS user_id, profile, timezone('UTC', ts) AS valid_from,
       timezone('UTC', valid_to) AS valid_to, "partition", "offset"
FROM v WHERE NOT is_delete
"""


def _segment(job: str, tables_dir: str) -> str:
    """A publishing batch name that is the same for every run over the same input."""
    return f"{job}-{hashlib.sha1(tables_dir.encode()).hexdigest()[:12]}"


class OrderRun(Run):
    """A run over the order-side topics.

    With ``materialize`` every topic is decoded once into a typed table and
    its rejects are written (the order job's contract); otherwise the
    decoders run inside the query plan, which saves the writes for jobs that
    only return rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, materialize: bool = False,
                 state_dir: str | None = None):
        super().__init__(spark, tables_dir, job, state_dir)
        self.materialize = materialize
        self._typed: dict[str, str] = {}

    def _decoded(self, name: str, decoder, columns: list[str], valid_only: bool) -> DataFrame:
        if self.materialize:
            if name not in self._typed:
                self._typed[name] = self.ingest(name, decoder, rejects=False)
            return self.typed(self._typed[name], columns, valid_only=valid_only)
        decoded = decoder(self.table(name))
        if valid_only:
            decoded = decoded.where(F.col("valid"))
        return decoded.select(*columns)

    def orders(self) -> DataFrame:
        """Valid orders (null user keys included)."""
        return self._decoded("order_log", decode_orders, records.ORDER_COLUMNS, True)

    def payments(self) -> DataFrame:
        """Valid payments with a non-null key."""
        return self._decoded("payment_log", decode_payments, PAYMENT_COLUMNS, True).where(
            F.col("order_key").isNotNull())

    def profiles(self) -> DataFrame:
        """Decoded profile records, with their valid flag."""
        return self._decoded("profile_log", decode_profiles, PROFILE_DECODED, False)

    def discounts(self) -> DataFrame:
        """The current discount table."""
        return changelog.discount_table(
            self._decoded("discount_log", decode_discounts, DISCOUNT_DECODED, False))

    def write_rejects(self) -> None:
        """The rejects of every topic this run ingested, in one job."""
        self.write_rejects_of(list(self._typed.values()))

    def order_times(self) -> DataFrame:
        """Users and times of all order records, read without their values."""
        return read_table(self.spark, self.tables_dir, "order_log").select(
            F.col("key").cast("string").alias("user_key"), F.col("timestamp").alias("ts"))

    def with_profile(self) -> DataFrame:
        keyed = self.orders().where(F.col("user_key").isNotNull())
        return plan.orders_with_profile(keyed, self.profiles(), self.order_times())

    def with_discount(self) -> DataFrame:
        return plan.orders_with_discount(self.with_profile(), self.discounts())

    def priced(self) -> DataFrame:
        return plan.discounted_orders(self.with_discount())

    def paid(self) -> DataFrame:
        return plan.match_paid(self.priced(), self.payments())


# Decoding and rejects ---------------------------------------------------------

def orders_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records as typed rows, invalid ones marked; rejects are written too."""
    run = Run(spark, tables_dir, "orders_decode")
    folder = run.ingest("order_log", decode_orders)
    return run.typed(folder, ORDER_DECODED)


def orders_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records as typed rows; any malformed value fails the whole job."""
    run = Run(spark, tables_dir, "orders_decode_strict")
    rows = strict(decode_orders(run.table("order_log")), "order").select(*records.ORDER_COLUMNS)
    return run.write(rows, "orders")


def payments_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records as typed rows, invalid ones marked; rejects are written too."""
    run = Run(spark, tables_dir, "payments_decode")
    folder = run.ingest("payment_log", decode_payments)
    return run.typed(folder, PAYMENT_DECODED)


def profiles_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile changelog records: raw-text updates and deletions."""
    run = Run(spark, tables_dir, "profiles_decode")
    folder = run.ingest("profile_log", decode_profiles)
    return run.typed(folder, PROFILE_DECODED)


def discounts_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount changelog records: typed updates and deletions."""
    run = Run(spark, tables_dir, "discounts_decode")
    folder = run.ingest("discount_log", decode_discounts)
    return run.typed(folder, DISCOUNT_DECODED)


# Changelog tables ------------------------------------------------------------

def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile of every user."""
    run = Run(spark, tables_dir, "profile_table")
    return changelog.profile_table(decode_profiles(run.table("profile_log")))


def discount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current discount factor per profile."""
    run = Run(spark, tables_dir, "discount_table")
    return changelog.discount_table(decode_discounts(run.table("discount_log")))


def profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every user's profiles."""
    run = Run(spark, tables_dir, "profile_versions")
    return changelog.profile_versions(decode_profiles(run.table("profile_log")))


def profile_table_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the profile changelog into a stored current-profile table; returns the table.

    With a lasting ``state_dir`` the next call merges only newer records.
    """
    run = Run(spark, tables_dir, "profile_table_merge", state_dir)
    return merge.merge_changes(spark, run.table("profile_log"), run.state("profile_table"))


# Record operators ------------------------------------------------------------

def expensive_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders with an amount above 1000."""
    return records.expensive_orders(OrderRun(spark, tables_dir, "expensive_orders").orders())


def order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order replaced by its product list."""
    return records.order_products(OrderRun(spark, tables_dir, "order_products").orders())


def order_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product of each valid order."""
    return records.order_product_lines(OrderRun(spark, tables_dir, "order_product_lines").orders())


def orders_by_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders re-keyed by their payload order id."""
    return records.orders_by_order_id(OrderRun(spark, tables_dir, "orders_by_order_id").orders())


def orders_replay(spark: SparkSession, tables_dir: str, partition: int = 0,
                  start_offset: int = 0, count: int = 10) -> DataFrame:
    """Re-read up to ``count`` records of one orders partition from an offset, decoded.

    Null values count toward ``count`` but give no row.
    """
    run = Run(spark, tables_dir, "orders_replay")
    window = topics.replay(run.table("order_log"), partition, start_offset, count)
    return decode_orders(window).select(*ORDER_DECODED[:-1])


# Enrichment and matching -----------------------------------------------------

def orders_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the user's profile current at the order's time."""
    return OrderRun(spark, tables_dir, "orders_with_profile").with_profile()


def orders_with_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders with their profile's current discount factor."""
    return OrderRun(spark, tables_dir, "orders_with_discount").with_discount()


def discounted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders priced with their discount factor."""
    return OrderRun(spark, tables_dir, "discounted_orders").priced()


def order_payment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record paired with every payment of its order id within 5 minutes."""
    run = OrderRun(spark, tables_dir, "order_payment_pairs")
    return plan.order_payment_pairs(records.orders_by_order_id(run.orders()), run.payments())


def paid_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched orders whose payment status is exactly PAID (amounts undiscounted)."""
    run = OrderRun(spark, tables_dir, "paid_pairs")
    return plan.paid_pairs(records.orders_by_order_id(run.orders()), run.payments())


def paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order job: discounted orders matched to PAID payments, published by order id."""
    run = OrderRun(spark, tables_dir, "paid_orders", materialize=True)
    result = run.write(run.paid(), "paid_orders")
    run.write_rejects()
    plan.publish_paid_orders(spark, result, run.path("topics/paid-orders"), _segment("paid_orders", tables_dir))
    return result


def paid_orders_publish(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The paid-orders topic after publishing the paid orders that it lacks.

    With a lasting ``state_dir`` a rerun adds nothing, and a run over a grown
    input adds what is new.
    """
    run = OrderRun(spark, tables_dir, "paid_orders_publish", materialize=True, state_dir=state_dir)
    paid = run.write(run.paid(), "paid_orders")
    run.write_rejects()
    topic_dir = run.state("topics/paid-orders")
    repair_paid_orders(run, paid, topic_dir)
    return topics.read_topic(spark, topic_dir)


def repair_paid_orders(run: Run, paid: DataFrame, topic_dir: str) -> DataFrame:
    """Append the paid orders that a topic lacks; returns how many it lacked per order and time.

    A second repair finds nothing missing and appends nothing.
    """
    topic = topics.read_topic(run.spark, topic_dir)
    lacking = run.write(plan.missing_paid_orders(paid, topic), "missing")
    rows = run.write(plan.rows_to_publish(paid, lacking), "to_publish")
    plan.publish_paid_orders(run.spark, rows, topic_dir, topics.content_name("paid-orders", rows, plan.PAID_ORDER_IDENTITY))
    return lacking


def repriced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that a rerun prices or drops differently, because discounts changed since."""
    run = OrderRun(spark, tables_dir, "repriced_orders")
    enriched = run.write(run.with_profile().drop("products"), "enriched")
    return plan.repriced_orders(enriched, decode_discounts(run.table("discount_log")), run.discounts())


def paid_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders and discounted revenue per day and profile."""
    run = OrderRun(spark, tables_dir, "paid_revenue_by_day")
    enriched = run.write(run.with_profile(), "enriched")
    priced = plan.discounted_orders(plan.orders_with_discount(enriched, run.discounts()))
    return plan.revenue_by_day(plan.match_paid(priced, run.payments()), enriched)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found together in at least 1 in 1,000 orders."""
    run = OrderRun(spark, tables_dir, "products_bought_together")
    return baskets.products_bought_together(run.write(run.orders().select("order_id", "products"), "orders"))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten products for each user that go with what the user ordered."""
    run = OrderRun(spark, tables_dir, "product_recommendations")
    orders = run.write(run.orders().select("order_id", "user_key", "products"), "orders")
    owned = orders.where(F.col("user_key").isNotNull()).select(
        F.col("user_key").alias("user_id"), F.explode("products").alias("product"))
    return baskets.recommend(owned, run.write(baskets.products_bought_together(orders), "pairs"))


def unenriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders dropped before payment matching, with the reason."""
    run = OrderRun(spark, tables_dir, "unenriched_orders")
    return plan.unenriched(run.orders(), run.profiles(), run.discounts(), run.order_times())


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments that match no order record within 5 minutes, for reconciliation."""
    run = OrderRun(spark, tables_dir, "orphan_payments")
    return plan.orphan_payments(run.payments(), records.orders_by_order_id(run.orders()))


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced orders with no PAID payment within 5 minutes."""
    run = OrderRun(spark, tables_dir, "unpaid_orders")
    return plan.unpaid_orders(run.priced(), run.payments())
