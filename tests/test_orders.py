"""Changelog tables, the three joins and the order job, against hand-made
cases and against the Python model over whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventloom.jobs import orders as jobs
from eventloom.operators import changelog, decode, merge, records
from eventloom.plans import orders as plan

from helpers import at, collect, envelope
import model

ORDER_TEMPLATE = '{{"orderId":"{oid}","user":"{user}","products":["p"],"amount":{amount}}}'


def order(user, oid, amount, partition, offset, seconds):
    return (user, ORDER_TEMPLATE.format(oid=oid, user=user, amount=amount), partition, offset, seconds)


def test_changelog_keeps_latest_and_drops_deleted_keys(spark):
    log = envelope(spark, [("a", "x", 0, 0, 0), ("a", "y", 0, 1, 1), ("b", "x", 0, 2, 2),
                           ("b", None, 0, 3, 3), (None, "z", 0, 4, 4)])
    table = changelog.profile_table(decode.decode_profiles(log))
    assert collect(table, "user_id", "profile") == [("a", "y")]


def test_changelog_ignores_invalid_records_and_latest_offset_wins(spark):
    log = envelope(spark, [("a", "x", 0, 0, 50), ("a", b"\xff", 0, 5, 60), ("a", "old-ts", 0, 3, 1),
                           ("a ", "spaced", 0, 4, 0), ("A", "upper", 0, 6, 0)])
    table = changelog.profile_table(decode.decode_profiles(log))
    assert collect(table, "user_id", "profile", "offset") == [
        ("A", "upper", 6), ("a", "old-ts", 3), ("a ", "spaced", 4)]


def test_profile_versions_intervals(spark):
    log = envelope(spark, [("u", "A", 0, 0, 10), ("u", "B", 0, 1, 20), ("u", None, 0, 2, 30),
                           ("u", "C", 0, 3, 40), ("u", "C", 0, 4, 40)])
    versions = changelog.profile_versions(decode.decode_profiles(log))
    assert collect(versions, "profile", "valid_from", "valid_to") == [
        ("A", at(10), at(20)), ("B", at(20), at(30)), ("C", at(40), None), ("C", at(40), at(40))]


def test_asof_join_uses_profile_at_order_time(spark):
    profiles = decode.decode_profiles(envelope(spark, [
        ("u", "A", 0, 0, 10), ("u", "B", 0, 1, 20), ("u", None, 0, 2, 30)]))
    orders = records.valid_orders(decode.decode_orders(envelope(spark, [
        order("u", "o5", 1, 0, 0, 5), order("u", "o10", 1, 0, 1, 10),
        order("u", "o25", 1, 0, 2, 25), order("u", "o35", 1, 0, 3, 35)])))
    enriched = plan.orders_with_profile(orders, profiles)
    assert collect(enriched, "order_id", "profile") == [("o10", "A"), ("o25", "B")]


def test_late_appended_profile_counts_at_its_timestamp(spark):
    profiles = decode.decode_profiles(envelope(spark, [("u", "NEW", 0, 0, 100), ("u", "OLD", 0, 9, 10)]))
    orders = records.valid_orders(decode.decode_orders(envelope(spark, [order("u", "o", 1, 0, 0, 50)])))
    assert collect(plan.orders_with_profile(orders, profiles), "profile") == [("OLD",)]


def test_discount_lookup_drops_orders_without_discount_and_multiplies(spark):
    profiles = decode.decode_profiles(envelope(spark, [("u", "GOLD", 0, 0, 0), ("v", "NONE", 0, 1, 0)]))
    discounts = changelog.discount_table(decode.decode_discounts(envelope(spark, [
        ("GOLD", '{"profile":"GOLD","amount":0.9}', 0, 0, 0)])))
    orders = records.valid_orders(decode.decode_orders(envelope(spark, [
        order("u", "o1", 100.0, 0, 0, 10), order("v", "o2", 100.0, 0, 1, 10)])))
    priced = plan.discounted_orders(plan.orders_with_discount(plan.orders_with_profile(orders, profiles), discounts))
    assert collect(priced, "order_id", "amount") == [("o1", 90.0)]


def test_interval_join_bounds_are_inclusive(spark):
    orders = records.orders_by_order_id(records.valid_orders(decode.decode_orders(envelope(spark, [
        order("u", "o", 1, 0, 0, 1000)]))))
    payments = decode.decode_payments(envelope(spark, [
        ("o", '{"orderId":"o","status":"PAID"}', 0, i, 1000 + s)
        for i, s in enumerate([-301, -300, 0, 300, 301])])).where(F.col("valid"))
    pairs = plan.order_payment_pairs(orders, payments)
    assert collect(pairs, "payment_offset") == [(1,), (2,), (3,)]
    assert {r["ts"] for r in pairs.collect()} == {at(1000), at(1300)}


def test_only_exact_paid_status_counts_and_nothing_is_deduplicated(spark):
    orders = records.orders_by_order_id(records.valid_orders(decode.decode_orders(envelope(spark, [
        order("u", "o", 1, 0, 0, 0)]))))
    payments = decode.decode_payments(envelope(spark, [
        ("o", '{"orderId":"o","status":"%s"}' % s, 0, i, 10)
        for i, s in enumerate(["PAID", "PAID", "paid", "PENDING", "PAID "])])).where(F.col("valid"))
    assert plan.paid_pairs(orders, payments).count() == 2


def _key(o, p):
    return (o["partition"], o["offset"], p["partition"], p["offset"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_paid_orders_match_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = {_key(o, p): (o, p) for o, p in model.paid_orders(tables_dir)}
    got = {(r["order_partition"], r["order_offset"], r["payment_partition"], r["payment_offset"]): r
           for r in jobs.paid_orders(spark, tables_dir).collect()}
    assert len(expected) > 0
    assert got.keys() == expected.keys()
    for k, (o, p) in expected.items():
        g = got[k]
        assert g["order_id"] == o["order_id"] and g["user_id"] == o["user_id"]
        assert g["products"] == o["products"]
        assert g["amount"] == pytest.approx(o["amount"], rel=1e-12)
        assert g["ts"] == max(o["ts"], p["ts"])


def test_enrichment_partitions_valid_orders(spark, sf001):
    valid = jobs.orders_by_order_id(spark, sf001).count()
    priced = jobs.discounted_orders(spark, sf001).count()
    dropped = jobs.unenriched_orders(spark, sf001)
    assert priced + dropped.count() == valid
    assert set(r["reason"] for r in dropped.select("reason").distinct().collect()) <= {
        "no_key", "no_profile", "no_discount"}
    assert dropped.where((F.col("reason") != "no_discount") & F.col("profile").isNotNull()).count() == 0


def test_unpaid_orders_match_model(spark, sf001):
    priced = model.priced_orders(sf001)
    payments = model.decoded(sf001, "payment_log", model.decode_payment)
    window = dt.timedelta(minutes=5)
    by_key = {}
    for p in payments:
        if p["valid"] and p["order_key"] is not None:
            by_key.setdefault(p["order_key"], []).append(p)
    expected = {}
    for o in priced:
        near = [p for p in by_key.get(o["order_id"], []) if abs(p["ts"] - o["ts"]) <= window]
        if not any(p["status"] == "PAID" for p in near):
            expected[(o["partition"], o["offset"])] = len(near)
    got = {(r["partition"], r["offset"]): r["payments_in_window"]
           for r in jobs.unpaid_orders(spark, sf001).collect()}
    assert got == expected


def test_profile_merge_over_any_split_equals_full_reduction(spark, workdir, sf001):
    log = spark.read.parquet(f"{sf001}/profile_log.parquet")
    expected = changelog.profile_table(decode.decode_profiles(log))
    store = f"{workdir}/profiles"
    cols = ["user_id", "profile", "partition", "offset", "ts"]
    for bound in (40, 90, 10_000_000):
        merge.merge_changes(spark, log.where(F.col("offset") < bound), store)
    assert merge.current_version(spark, store) == 3
    merge.merge_changes(spark, log, store)
    assert merge.current_version(spark, store) == 3, "a rerun without new records changes nothing"
    assert collect(merge.read_table(spark, store), *cols) == collect(expected, *cols)


def test_profile_merge_keeps_deletions_across_partitions(spark, workdir):
    store = f"{workdir}/profiles"
    merge.merge_changes(spark, envelope(spark, [("u", "A", 0, 5, 0), ("u", None, 0, 9, 1)]), store)
    assert merge.read_table(spark, store).count() == 0
    # An older record (lower offset) from another partition arrives later.
    late = envelope(spark, [("u", "A", 0, 5, 0), ("u", None, 0, 9, 1), ("u", "B", 1, 3, 2)])
    merge.merge_changes(spark, late, store)
    assert merge.read_table(spark, store).count() == 0
    newer = late.unionByName(envelope(spark, [("u", "C", 1, 12, 3)]))
    assert collect(merge.merge_changes(spark, newer, store), "user_id", "profile") == [("u", "C")]


def test_orphan_payments_match_model(spark, sf001):
    orders = [o for o in model.decoded(sf001, "order_log", model.decode_order) if o["valid"]]
    payments = [p for p in model.decoded(sf001, "payment_log", model.decode_payment)
                if p["valid"] and p["order_key"] is not None]
    matched = {(p["partition"], p["offset"]) for _o, p in model.pairs(orders, payments)}
    expected = sorted((p["partition"], p["offset"]) for p in payments if (p["partition"], p["offset"]) not in matched)
    got = collect(jobs.orphan_payments(spark, sf001), "partition", "offset")
    assert got == expected and len(expected) > 0


def test_a_changed_user_rewrites_one_bucket(spark, workdir):
    store = os.path.join(workdir, "profiles")
    merge.merge_changes(spark, envelope(spark, [(f"u{i}", "A", 0, i, 0) for i in range(50)]), store, buckets=8)
    merge.merge_changes(spark, envelope(spark, [("u7", "B", 0, 60, 1)]), store)
    assert len([n for n in os.listdir(os.path.join(store, "v=0000000002", "state")) if n.startswith("bucket=")]) == 1
    table = dict(collect(merge.read_table(spark, store), "user_id", "profile"))
    assert table == {f"u{i}": "A" for i in range(50)} | {"u7": "B"}
