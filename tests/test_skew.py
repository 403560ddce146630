"""A key holding a third of the rows: joins split it and the results stay whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventloom.operators import decode, joins, records
from eventloom.plans import orders as plan

from helpers import T0, envelope

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _skewed_inputs(spark):
    # Made-up orders: user "hot" places a third of them over 20 days and
    # changes profile every day; 40 other users place the rest.
    orders, profiles = [], []
    offset = 0
    for i in range(1200):
        user = "hot" if i % 3 == 0 else f"u{i % 40}"
        seconds = i * 1440
        value = '{"orderId":"o%d","user":"%s","products":["p"],"amount":%d}' % (i, user, 10 + i % 7)
        orders.append((user, value, i % 4, offset, seconds))
        offset += 1
    for day in range(20):
        profiles.append(("hot", f"P{day % 3}", 0, day, day * 86400 + 600))
    for u in range(40):
        profiles.append((f"u{u}", "STD", 1, u, 0))
    return envelope(spark, orders), envelope(spark, profiles)


def _expected(order_rows, profile_rows):
    by_user = {}
    for k, v, p, o, s in profile_rows:
        by_user.setdefault(k, []).append((s, o, p, v))
    out = set()
    for k, v, p, o, s in order_rows:
        cands = [c for c in by_user.get(k, []) if c[0] <= s]
        if cands:
            out.add((p, o, max(cands)[3]))
    return out


def test_enrichment_with_a_hot_user_stays_whole(spark, skew_settings):
    orders_log, profile_log = _skewed_inputs(spark)
    orders = records.valid_orders(decode.decode_orders(orders_log))
    enriched = plan.orders_with_profile(orders, decode.decode_profiles(profile_log))
    got = {(r["partition"], r["offset"], r["profile"]) for r in enriched.collect()}
    order_rows = [(r["key"].decode(), None, r["partition"], r["offset"],
                   (r["timestamp"] - T0).total_seconds()) for r in orders_log.collect()]
    profile_rows = [(r["key"].decode(), r["value"].decode(), r["partition"], r["offset"],
                     (r["timestamp"] - T0).total_seconds()) for r in profile_log.collect()]
    assert got == _expected(order_rows, profile_rows)
    assert len(got) == 1200 - sum(1 for i in range(0, 1200, 3) if i * 1440 < 600)


def test_one_user_with_a_long_history_spreads_over_tasks(spark):
    # Made-up orders every 25 s and profile changes every 250 s, in 29 days.
    orders = spark.range(100_000).select(F.lit("u").alias("k"), F.col("id").alias("order"),
                                         F.timestamp_seconds(F.col("id") * 25 + 7).alias("ts"))
    changes = spark.range(10_000).select(F.lit("u").alias("k"), F.timestamp_seconds(F.col("id") * 250).alias("ts"),
                                         F.col("id").alias("offset"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = joins.asof_join(orders, changes, "k", "ts", ["offset"], "current")
        right = F.col("current.offset") == F.floor((F.col("order") * 25 + 7) / 250)
        tasks = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_if(right).alias("right")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(t["right"] for t in tasks) == 100_000
    assert len(tasks) > 1 and max(t["n"] for t in tasks) < 70_000


def test_hot_order_id_pairs_are_all_found(spark, skew_settings):
    # Made-up records: one order id carries a third of all orders and payments.
    orders, payments = [], []
    for i in range(600):
        oid = "hot" if i % 3 == 0 else f"o{i}"
        orders.append(("u", '{"orderId":"%s","user":"u","products":[],"amount":1}' % oid, 0, i, i * 100))
        payments.append((oid, '{"orderId":"%s","status":"PAID"}' % oid, 0, i, i * 100 + 150))
    o = records.orders_by_order_id(records.valid_orders(decode.decode_orders(envelope(spark, orders))))
    p = decode.decode_payments(envelope(spark, payments)).where(F.col("valid"))
    got = plan.order_payment_pairs(o, p).count()
    window = dt.timedelta(minutes=5).total_seconds()
    pairs = 0
    keyed_orders = [("hot" if i % 3 == 0 else f"o{i}", i * 100) for i in range(600)]
    keyed_payments = [("hot" if i % 3 == 0 else f"o{i}", i * 100 + 150) for i in range(600)]
    for ko, so in keyed_orders:
        for kp, sp in keyed_payments:
            if ko == kp and abs(sp - so) <= window:
                pairs += 1
    assert got == pairs
