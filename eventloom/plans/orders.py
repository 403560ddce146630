"""The order job: enrich orders with the user's profile at order time and the
profile's current discount, price them, and match them to PAID payments made
within five minutes either way.

Plan shape: decode (map-only) -> as-of join by user and day (one exchange;
the hot reseller's days go to different tasks) -> replicated lookup of the discount table (no
exchange) -> interval join by order id (one exchange). Filters on status and
validity sit below the joins, so only useful rows are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import jsontext as J
from eventloom.operators import changelog, joins, records
from eventloom.operators.decode import decode_discounts, decode_orders, decode_payments, decode_profiles
from eventloom.sources import topics

PAYMENT_WINDOW = dt.timedelta(minutes=5)
PAID = "PAID"
PAID_ORDERS_TOPIC = "paid-orders"
PAID_ORDERS_PARTITIONS = 12
PAID_ORDER_IDENTITY = ["order_partition", "order_offset", "payment_partition", "payment_offset"]


def keyed_orders(order_log: DataFrame) -> DataFrame:
    """Valid orders that have a user key: the input of enrichment."""
    return records.valid_orders(decode_orders(order_log)).where(F.col("user_key").isNotNull())


def usable_payments(payment_log: DataFrame) -> DataFrame:
    """Valid payments with a non-null key, in the columns the matching needs."""
    return (decode_payments(payment_log)
            .where(F.col("valid") & F.col("order_key").isNotNull())
            .select("partition", "offset", "order_key", "ts", "order_id", "status"))


def current_discounts(discount_log: DataFrame) -> DataFrame:
    return changelog.discount_table(decode_discounts(discount_log))


def with_current_profile(orders: DataFrame, profiles: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Orders with ``current``, the user's latest profile record at the order's time (null if none).

    ``profiles`` are decoded profile records; see ``joins.asof_join`` for ``moments``.
    """
    changes = profiles.where(F.col("valid") & F.col("user_key").isNotNull()).select(
        "user_key", "ts", "offset", "partition", "is_delete", "profile")
    return joins.asof_join(orders, changes, "user_key", "ts", ["offset", "partition"], "current", moments)


def orders_with_profile(orders: DataFrame, profiles: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Orders with the user's profile as it was at the order's time.

    ``orders`` are valid orders with a user key. Orders with no current profile
    (none yet, or deleted) give no row.
    """
    return (with_current_profile(orders, profiles, moments).where(~F.col("current.is_delete"))
            .select(*records.ORDER_COLUMNS, "current.profile"))


def orders_with_discount(enriched: DataFrame, discounts: DataFrame) -> DataFrame:
    """Enriched orders with their profile's current discount factor.

    ``discounts`` is the discount table (profile, factor, ...): small, so it
    is replicated behind a row-count check. Orders whose profile has no
    discount are dropped.
    """
    table = joins.checked_broadcast(discounts.select("profile", F.col("factor")))
    return enriched.join(table, "profile", "inner").select(
        *records.ORDER_COLUMNS, "profile", "factor")


def discounted_orders(with_discount: DataFrame) -> DataFrame:
    """Amount multiplied by the discount factor, unrounded; factor is a multiplier."""
    return with_discount.select(
        *[c for c in records.ORDER_COLUMNS if c != "amount"],
        (F.col("amount") * F.col("factor")).alias("amount"),
    ).select(*records.ORDER_COLUMNS)


def price_orders(order_log: DataFrame, profile_log: DataFrame, discount_log: DataFrame) -> DataFrame:
    """Decode the three topics and return discounted orders."""
    enriched = orders_with_profile(keyed_orders(order_log), decode_profiles(profile_log))
    return discounted_orders(orders_with_discount(enriched, current_discounts(discount_log)))


def order_payment_pairs(orders_by_id: DataFrame, payments: DataFrame,
                        window: dt.timedelta = PAYMENT_WINDOW, bucketed: bool = True) -> DataFrame:
    """Every (order record, payment record) pair of one order id within the window."""
    o, p = orders_by_id.alias("o"), payments.alias("p")
    pairs = joins.interval_join(o, p, F.col("o.order_key"), F.col("p.order_key"),
                                F.col("o.ts"), F.col("p.ts"), window, bucketed=bucketed)
    return pairs.select(
        F.col("o.partition").alias("order_partition"), F.col("o.offset").alias("order_offset"),
        F.col("p.partition").alias("payment_partition"), F.col("p.offset").alias("payment_offset"),
        F.col("o.order_key").alias("order_id"),
        F.col("o.ts").alias("order_ts"), F.col("p.ts").alias("payment_ts"),
        F.col("p.status").alias("status"),
        F.greatest(F.col("o.ts"), F.col("p.ts")).alias("ts"),
    )


def paid_pairs(orders_by_id: DataFrame, payments: DataFrame,
               window: dt.timedelta = PAYMENT_WINDOW) -> DataFrame:
    """Matched orders whose payment status is exactly PAID, with the order's fields."""
    o = orders_by_id.alias("o")
    p = payments.where(F.col("status") == PAID).alias("p")
    pairs = joins.interval_join(o, p, F.col("o.order_key"), F.col("p.order_key"),
                                F.col("o.ts"), F.col("p.ts"), window)
    return pairs.select(
        F.col("o.partition").alias("order_partition"), F.col("o.offset").alias("order_offset"),
        F.col("p.partition").alias("payment_partition"), F.col("p.offset").alias("payment_offset"),
        F.col("o.order_key").alias("order_id"), F.col("o.user_key").alias("user_key"),
        F.col("o.products").alias("products"), F.col("o.amount").alias("amount"),
        F.greatest(F.col("o.ts"), F.col("p.ts")).alias("ts"),
    )


def paid_orders(order_log: DataFrame, profile_log: DataFrame, discount_log: DataFrame,
                payment_log: DataFrame, window: dt.timedelta = PAYMENT_WINDOW) -> DataFrame:
    """The order job end to end: discounted orders paired with PAID payments.

    One row per pair, nothing deduplicated: repeated order records or two PAID
    payments in the window give extra rows. Columns: order_partition,
    order_offset, payment_partition, payment_offset, order_id, user_id (the
    payload user), products, amount (discounted), ts (the later time).
    """
    priced = price_orders(order_log, profile_log, discount_log)
    return match_paid(priced, usable_payments(payment_log), window)


def match_paid(priced: DataFrame, payments: DataFrame,
               window: dt.timedelta = PAYMENT_WINDOW) -> DataFrame:
    """Pair priced orders with PAID payments of the same order id in the window."""
    return match_paid_by_id(records.orders_by_order_id(priced), payments, window)


def match_paid_by_id(orders_by_id: DataFrame, payments: DataFrame,
                     window: dt.timedelta = PAYMENT_WINDOW, bucketed: bool = True) -> DataFrame:
    """Pair orders already keyed by order id with PAID payments in the window."""
    o = orders_by_id.alias("o")
    p = payments.where(F.col("status") == PAID).alias("p")
    pairs = joins.interval_join(o, p, F.col("o.order_key"), F.col("p.order_key"),
                                F.col("o.ts"), F.col("p.ts"), window, bucketed=bucketed)
    return pairs.select(
        F.col("o.partition").alias("order_partition"), F.col("o.offset").alias("order_offset"),
        F.col("p.partition").alias("payment_partition"), F.col("p.offset").alias("payment_offset"),
        F.col("o.order_key").alias("order_id"), F.col("o.user_id").alias("user_id"),
        F.col("o.products").alias("products"), F.col("o.amount").alias("amount"),
        F.greatest(F.col("o.ts"), F.col("p.ts")).alias("ts"),
    )


def paid_order_records(paid: DataFrame) -> DataFrame:
    """Paid orders as topic records keyed by order id (raw UTF-8) with compact
    JSON values ``{"orderId","user","products","amount"}``."""
    value = J.compact_json_bytes(F.struct(
        F.col("order_id").alias("orderId"), F.col("user_id").alias("user"),
        F.col("products").alias("products"), F.col("amount").alias("amount")))
    return paid.select(F.col("order_id").cast("binary").alias("key"), value.alias("value"),
                       F.col("ts").alias("timestamp"), *PAID_ORDER_IDENTITY)


def publish_paid_orders(spark: SparkSession, paid: DataFrame, topic_dir: str, segment: str) -> bool:
    """Publish paid orders to the paid-orders topic; a rerun of a segment adds nothing."""
    return topics.publish(spark, paid_order_records(paid), topic_dir, PAID_ORDERS_TOPIC, segment,
                          PAID_ORDERS_PARTITIONS, PAID_ORDER_IDENTITY)


def repriced_orders(enriched: DataFrame, discounts: DataFrame, current: DataFrame) -> DataFrame:
    """Orders whose profile has another discount now than at the order's time.

    ``enriched`` (orders with their profile) is read twice, so it should be a
    stored table; ``discounts`` are decoded discount records and ``current`` is
    the discount table. A null factor stands for no discount. difference is what
    the order's price changes by, null if either factor is.
    """
    changes = discounts.where(F.col("valid") & F.col("profile_key").isNotNull()).select(
        F.col("profile_key").alias("profile"), "ts", "offset", "partition",
        F.when(~F.col("is_delete"), F.col("factor")).alias("factor"))
    # Few profiles share all orders: hours spread them over more tasks than days.
    then = joins.asof_join(enriched, changes, "profile", "ts", ["offset", "partition"], "_then", bucket="hour")
    now = joins.checked_broadcast(current.select("profile", F.col("factor").alias("factor_now")))
    both = then.join(now, "profile", "left").withColumn("factor_then", F.col("_then.factor"))
    return both.where(~F.col("factor_then").eqNullSafe(F.col("factor_now"))).select(
        "partition", "offset", "order_id", "user_key", "ts", "profile", "amount", "factor_then", "factor_now",
        (F.col("amount") * (F.col("factor_now") - F.col("factor_then"))).alias("difference"))


def revenue_by_day(paid: DataFrame, enriched: DataFrame) -> DataFrame:
    """Paid orders and their discounted revenue per UTC day and profile.

    Each order id counts once, through its ``paid`` row with the smallest (ts,
    order_partition, order_offset), under the profile that ``enriched`` gives
    that order record.
    """
    first = paid.groupBy("order_id").agg(
        F.min(F.struct("ts", "order_partition", "order_offset", "payment_partition", "payment_offset", "amount")).alias("o"))
    profiles = enriched.select(F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "profile")
    return (first.select("o.*").join(profiles, ["order_partition", "order_offset"])
            .groupBy(F.to_date("ts").alias("day"), "profile")
            .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue")))


def missing_paid_orders(paid: DataFrame, topic: DataFrame) -> DataFrame:
    """The (order_id, ts) of which ``paid`` has more rows than the paid-orders topic has records.

    Columns: order_id, ts and missing, the difference. Amounts aren't compared,
    because a stream may have used an older discount.
    """
    held = topic.groupBy(F.col("key").cast("string").alias("order_id"), F.col("timestamp").alias("ts")).agg(
        F.count("*").alias("_held"))
    return (paid.groupBy("order_id", "ts").agg(F.count("*").alias("_wanted"))
            .join(held, ["order_id", "ts"], "left")
            .withColumn("missing", F.col("_wanted") - F.coalesce("_held", F.lit(0)))
            .where(F.col("missing") > 0).select("order_id", "ts", "missing"))


def rows_to_publish(paid: DataFrame, missing: DataFrame) -> DataFrame:
    """As many rows of ``paid`` as are ``missing`` per (order_id, ts), the latest records first."""
    newest = Window.partitionBy("order_id", "ts").orderBy(*[F.desc(c) for c in PAID_ORDER_IDENTITY])
    return (paid.join(missing, ["order_id", "ts"]).withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") <= F.col("missing")).select(*paid.columns))


def unenriched(orders: DataFrame, profiles: DataFrame, discounts: DataFrame,
               moments: DataFrame | None = None) -> DataFrame:
    """Valid orders the job drops before payment matching, with the reason.

    ``orders`` are valid orders (null keys included), ``profiles`` decoded
    profile records and ``discounts`` the discount table. reason is ``no_key``
    (null user key), ``no_profile`` (no profile current at the order's time)
    or ``no_discount`` (the current profile has no discount).
    """
    with_profile = with_current_profile(orders, profiles, moments).select(
        "partition", "offset", "user_key", "ts", "order_id", "current.profile",
        F.coalesce(~F.col("current.is_delete"), F.lit(False)).alias("_has_profile"))
    table = joins.checked_broadcast(discounts.select("profile", F.lit(True).alias("_has_discount")))
    checked = with_profile.join(table, "profile", "left")
    reason = (F.when(F.col("user_key").isNull(), F.lit("no_key"))
               .when(~F.col("_has_profile"), F.lit("no_profile"))
               .when(F.col("_has_discount").isNull(), F.lit("no_discount")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "user_key", "ts", "order_id",
                    F.when(F.col("reason") == "no_discount", F.col("profile")).alias("profile"),
                    "reason"))


def unpaid_orders(priced: DataFrame, payments: DataFrame,
                  window: dt.timedelta = PAYMENT_WINDOW) -> DataFrame:
    """Priced orders with no PAID payment in the window, for follow-up.

    payments_in_window counts the valid payment records of the order in the
    window, whatever their status. The aggregation groups by the join key as
    well, so it reuses the join's partitioning instead of shuffling again.
    """
    o = records.orders_by_order_id(priced).alias("o")
    p = payments.alias("p")
    pairs = joins.interval_join(o, p, F.col("o.order_key"), F.col("p.order_key"),
                                F.col("o.ts"), F.col("p.ts"), window, how="left")
    grouped = pairs.groupBy(
        F.col(joins.LEFT_BUCKET),
        F.col("o.order_key").alias("order_id"), F.col("o.partition").alias("partition"),
        F.col("o.offset").alias("offset"), F.col("o.user_key").alias("user_key"),
        F.col("o.ts").alias("ts"), F.col("o.amount").alias("amount"),
    ).agg(
        F.count(F.col("p.offset")).alias("payments_in_window"),
        F.max(F.coalesce(F.col("p.status") == PAID, F.lit(False))).alias("_paid"),
    )
    return grouped.where(~F.col("_paid")).select(
        "partition", "offset", "order_id", "user_key", "ts", "amount", "payments_in_window")


def orphan_payments(payments: DataFrame, orders_by_id: DataFrame,
                    window: dt.timedelta = PAYMENT_WINDOW) -> DataFrame:
    """Valid payments that no order record of their order id is within the window of.

    An anti join on the same bucketed interval condition as the matching, so
    a payment is orphaned exactly when it takes part in no pair. Columns:
    partition, offset, order_key, ts, status.
    """
    p, o = payments.alias("p"), orders_by_id.alias("o")
    unmatched = joins.interval_join(p, o, F.col("p.order_key"), F.col("o.order_key"),
                                    F.col("p.ts"), F.col("o.ts"), window, how="left_anti")
    return unmatched.select("partition", "offset", "order_key", "ts", "status")
