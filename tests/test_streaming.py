"""Streaming forms: several micro-batches and restarts give the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventloom.jobs import orders as order_jobs
from eventloom.jobs import streams as stream_jobs
from eventloom.jobs import topics as topic_jobs
from eventloom.operators import changelog, decode
from eventloom.operators.decode import decode_orders
from eventloom.sources.tables import (ENVELOPE, read_stream_dir, read_table,
                                      read_table_stream)
from eventloom.streaming import consumers as stream_consumers
from eventloom.streaming import enrich, ingest, pairs, tables
from eventloom.streaming.runner import dropped_by_watermark

from helpers import at, collect, envelope, land


def _slice_by_offset(tables_dir: str, name: str, landing: str, parts: int) -> list[str]:
    """Cut a topic table into files by offset range, in append order."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    hi = pc.max(table["offset"]).as_py() + 1
    bounds = [hi * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(table["offset"], bounds[i]), pc.less(table["offset"], bounds[i + 1]))
        path = os.path.join(landing, f"{name}-{i:03d}.parquet")
        files.append((path, table.filter(mask)))
    return files


def _slice_by_time(tables_dir: str, names: list[str], landing: dict[str, str], cuts: list[dt.datetime]):
    """Cut several topic tables at the same timestamps, so slice k of each holds
    every record up to cut k."""
    out = []
    for k in range(len(cuts) + 1):
        step = []
        for name in names:
            table = pq.read_table(f"{tables_dir}/{name}.parquet")
            ts = pc.cast(table["timestamp"], "timestamp[us]")
            lo = cuts[k - 1] if k > 0 else None
            hi = cuts[k] if k < len(cuts) else None
            mask = None
            if lo is not None:
                mask = pc.greater_equal(ts, lo)
            if hi is not None:
                upper = pc.less(ts, hi)
                mask = upper if mask is None else pc.and_(mask, upper)
            part = table if mask is None else table.filter(mask)
            step.append((os.path.join(landing[name], f"{name}-{k:03d}.parquet"), part))
        out.append(step)
    return out


def test_ingest_stream_with_restarts_equals_batch(spark, workdir, sf001):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    typed, rejects, ck = (os.path.join(workdir, n) for n in ("typed", "rejects", "ck"))
    for i, (path, part) in enumerate(_slice_by_offset(sf001, "order_log", landing, 4)):
        pq.write_table(part, path)
        # Each run consumes what has landed and stops; the next one resumes.
        stream = read_stream_dir(spark, landing, "order_log", max_files_per_trigger=1)
        ingest.ingest_stream(spark, stream, decode_orders, typed, rejects, ck)
    got = ingest.read_ingested(spark, typed, ["partition", "offset"])
    batch = decode.decode_orders(read_table(spark, sf001, "order_log"))
    assert got.count() == batch.where(F.col("valid")).count()
    assert got.distinct().count() == got.count()
    assert spark.read.parquet(rejects).count() == batch.where(~F.col("valid")).count()


def test_profile_table_stream_snapshot_equals_batch(spark, workdir, sf001):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    changes, ck = os.path.join(workdir, "changes"), os.path.join(workdir, "ck")
    for path, part in _slice_by_offset(sf001, "profile_log", landing, 3):
        pq.write_table(part, path)
        tables.maintain_profile_table(spark, read_stream_dir(spark, landing, "profile_log"), changes, ck)
    got = tables.snapshot(spark, changes)
    expected = changelog.profile_table(decode.decode_profiles(read_table(spark, sf001, "profile_log")))
    cols = ["user_id", "profile", "partition", "offset", "ts"]
    assert collect(got, *cols) == collect(expected, *cols)


def test_profile_table_stream_emits_deletions(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    changes, ck = os.path.join(workdir, "changes"), os.path.join(workdir, "ck")
    first = envelope(spark, [("a", "x", 0, 0, 0), ("b", "y", 0, 1, 0)])
    second = envelope(spark, [("a", None, 0, 2, 5)])
    for i, df in enumerate([first, second]):
        land(df, os.path.join(landing, f"profile_log-{i}.parquet"))
        tables.maintain_profile_table(spark, read_stream_dir(spark, landing, "profile_log"), changes, ck)
    emitted = spark.read.parquet(changes)
    assert collect(emitted.where(F.col("batch_id") == 1), "user_id", "profile") == [("a", None)]
    assert collect(tables.snapshot(spark, changes), "user_id", "profile") == [("b", "y")]


def test_enrichment_over_time_slices_equals_batch(spark, workdir, sf001):
    names = ["order_log", "profile_log"]
    landing = {n: os.path.join(workdir, n) for n in names}
    for d in landing.values():
        os.makedirs(d)
    cuts = [dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 18)]
    out, ck = (os.path.join(workdir, n) for n in ("out", "ck"))
    for step in _slice_by_time(sf001, names, landing, cuts):
        for path, part in step:
            pq.write_table(part, path)
        enrich.enrich_stream(spark, read_stream_dir(spark, landing["order_log"], "order_log"),
                             read_stream_dir(spark, landing["profile_log"], "profile_log"),
                             out, ck)
    got = spark.read.parquet(out)
    expected = order_jobs.orders_with_profile(spark, sf001)
    cols = ["partition", "offset", "profile", "ts", "order_id", "user_id", "products", "amount"]
    assert collect(got, *cols) == collect(expected, *cols)


def test_profile_arriving_late_does_not_change_emitted_orders(spark, workdir):
    order = '{"orderId":"o","user":"u","products":[],"amount":1}'
    ld_o, ld_p = os.path.join(workdir, "o"), os.path.join(workdir, "p")
    os.makedirs(ld_o)
    os.makedirs(ld_p)
    out, ck = (os.path.join(workdir, n) for n in ("out", "ck"))
    steps = [
        (envelope(spark, [("u", order, 0, 0, 100)]), envelope(spark, [("u", "A", 0, 0, 10)])),
        (envelope(spark, [("u", order, 0, 1, 200)]), envelope(spark, [("u", "B", 0, 1, 50)])),
    ]
    for i, (orders_df, profiles_df) in enumerate(steps):
        land(orders_df, os.path.join(ld_o, f"order_log-{i}.parquet"))
        land(profiles_df, os.path.join(ld_p, f"profile_log-{i}.parquet"))
        enrich.enrich_stream(spark, read_stream_dir(spark, ld_o, "order_log"),
                             read_stream_dir(spark, ld_p, "profile_log"), out, ck)
    assert collect(spark.read.parquet(out), "offset", "profile") == [(0, "A"), (1, "B")]


def test_deleted_profile_ends_and_only_the_users_of_a_batch_are_touched(spark, workdir):
    order = '{"orderId":"o","user":"u","products":[],"amount":1}'
    ld_o, ld_p, out, ck = (os.path.join(workdir, n) for n in ("o", "p", "out", "ck"))
    os.makedirs(ld_o)
    os.makedirs(ld_p)
    steps = [  # orders, then profile records; every step is a run of its own
        ([("u", order, 0, 0, 100), ("v", order, 0, 1, 100)], [("u", "A", 0, 0, 10), ("v", "B", 0, 1, 10)]),
        ([("u", order, 0, 2, 200)], [("u", None, 0, 2, 150)]),
        ([("u", order, 0, 3, 120), ("u", order, 0, 4, 300)], [("u", "C", 0, 3, 250)]),
    ]
    for i, (orders_rows, profile_rows) in enumerate(steps):
        land(envelope(spark, orders_rows), os.path.join(ld_o, f"order_log-{i}.parquet"))
        land(envelope(spark, profile_rows), os.path.join(ld_p, f"profile_log-{i}.parquet"))
        query = enrich.enrich_stream(spark, read_stream_dir(spark, ld_o, "order_log"),
                                     read_stream_dir(spark, ld_p, "profile_log"), out, ck)
    assert collect(spark.read.parquet(out), "offset", "profile") == [(0, "A"), (1, "B"), (3, "A"), (4, "C")]
    # Only user u's history was written, and once.
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 1


def test_pairs_stream_equals_batch_in_one_micro_batch(spark, sf001):
    got = stream_jobs.order_payment_pairs_stream(spark, sf001)
    expected = order_jobs.order_payment_pairs(spark, sf001)
    cols = ["order_partition", "order_offset", "payment_partition", "payment_offset", "ts"]
    assert collect(got, *cols) == collect(expected, *cols)


def test_payment_behind_the_watermark_is_dropped_and_counted(spark, workdir):
    order = '{"orderId":"o%d","user":"u","products":[],"amount":1}'
    pay = '{"orderId":"o%d","status":"PAID"}'
    ld_o, ld_p = os.path.join(workdir, "o"), os.path.join(workdir, "p")
    os.makedirs(ld_o)
    os.makedirs(ld_p)
    day = 86400
    batches = [
        (envelope(spark, [("u", order % 1, 0, 0, 0)]), envelope(spark, [("o1", pay % 1, 0, 0, 10)])),
        (envelope(spark, [("u", order % 2, 0, 1, 3 * day)]), envelope(spark, [("o2", pay % 2, 0, 1, 3 * day)])),
        # An in-window payment of order 1, arriving two days behind the watermark.
        (envelope(spark, [("u", order % 3, 0, 2, 3 * day + 5)]), envelope(spark, [("o1", pay % 1, 0, 2, 20)])),
    ]
    out, ck = os.path.join(workdir, "pairs"), os.path.join(workdir, "ck")
    late_out, marks, late_ck = (os.path.join(workdir, n) for n in ("late", "marks", "late_ck"))
    dropped = 0
    for i, (o, p) in enumerate(batches):
        land(o, os.path.join(ld_o, f"order_log-{i}.parquet"))
        land(p, os.path.join(ld_p, f"payment_log-{i}.parquet"))
        q = pairs.run_pairs(spark, read_stream_dir(spark, ld_o, "order_log"),
                            read_stream_dir(spark, ld_p, "payment_log"), out, ck)
        dropped += dropped_by_watermark(q)
        pairs.late_records(spark, read_stream_dir(spark, ld_o, "order_log"),
                           read_stream_dir(spark, ld_p, "payment_log"), marks, late_out, late_ck)
    got = spark.read.parquet(out)
    assert collect(got, "order_id", "payment_offset") == [("o1", 0), ("o2", 1)]
    assert dropped == 1
    assert collect(spark.read.parquet(late_out), "side", "offset") == [("payment", 2)]


def test_speed_consumer_stream_across_restarts_delivers_each_record_once(spark, workdir, sf001):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    base = read_table(spark, sf001, "consumer_offsets")
    commits, delivered, ck = (os.path.join(workdir, n) for n in ("commits", "delivered", "ck"))
    for path, part in _slice_by_offset(sf001, "speed_log", landing, 3):
        pq.write_table(part, path)
        stream_consumers.consume_speeds(spark, read_stream_dir(spark, landing, "speed_log"), base,
                                        commits, delivered, ck, "speed-printer")
    got = spark.read.parquet(delivered).select("partition", "offset")
    expected = topic_jobs.deliver_speeds(spark, read_table(spark, sf001, "speed_log"), base,
                                         os.path.join(workdir, "c2"), os.path.join(workdir, "d2"))
    assert got.count() == got.distinct().count()
    assert collect(got, "partition", "offset") == collect(expected, "partition", "offset")


def test_discount_change_applies_to_later_micro_batches_only(spark, workdir):
    order = '{"orderId":"o%d","user":"u","products":[],"amount":100}'
    ld_o, ld_p, ld_d = (os.path.join(workdir, n) for n in ("o", "p", "d"))
    for d in (ld_o, ld_p, ld_d):
        os.makedirs(d)
    out, ck = (os.path.join(workdir, n) for n in ("out", "ck"))
    land(envelope(spark, [("u", "GOLD", 0, 0, 0)]), os.path.join(ld_p, "profile_log-0.parquet"))
    discounts = [('{"profile":"GOLD","amount":0.9}', 0), ('{"profile":"GOLD","amount":0.5}', 1)]
    for i, (value, offset) in enumerate(discounts):
        land(envelope(spark, [("GOLD", value, 0, offset, offset)]), os.path.join(ld_d, f"discount_log-{i}.parquet"))
        land(envelope(spark, [("u", order % i, 0, i, 100 + i)]), os.path.join(ld_o, f"order_log-{i}.parquet"))
        enrich.enrich_stream(spark, read_stream_dir(spark, ld_o, "order_log"),
                             read_stream_dir(spark, ld_p, "profile_log"), out, ck,
                             discounts=lambda: spark.read.schema(ENVELOPE).parquet(ld_d), price=True)
    assert collect(spark.read.parquet(out), "order_id", "amount") == [("o0", 90.0), ("o1", 50.0)]


def test_a_stream_has_no_more_state_partitions_than_the_cluster_has_cores(spark, workdir):
    landed, changes, before = os.path.join(workdir, "in"), os.path.join(workdir, "out"), spark.conf.get("spark.sql.shuffle.partitions")
    os.makedirs(landed)
    land(envelope(spark, [(f"u{i}", "{}", 0, i, i) for i in range(9)]), os.path.join(landed, "profile_log-0.parquet"))
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        query = tables.maintain_profile_table(spark, read_stream_dir(spark, landed, "profile_log"), changes, os.path.join(workdir, "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = {op["numShufflePartitions"] for p in query.recentProgress for op in p["stateOperators"]}
    assert stores == {spark.sparkContext.defaultParallelism}
    assert spark.read.parquet(changes).count() == 9


def test_tables_stored_as_folders_are_streamed(spark, workdir):
    rows = [("u", '{"orderId":"o%d","user":"u","products":[],"amount":1}' % i, 0, i, i) for i in range(6)]
    envelope(spark, rows).repartition(3).write.parquet(os.path.join(workdir, "order_log.parquet"))
    stream = read_table_stream(spark, workdir, "order_log")
    typed = os.path.join(workdir, "typed")
    ingest.ingest_stream(spark, stream, decode.decode_orders, typed, os.path.join(workdir, "rejects"),
                  os.path.join(workdir, "ck"))
    assert [o for o, in collect(ingest.read_ingested(spark, typed, ["offset"]), "offset")] == list(range(6))


def test_a_micro_batch_of_tombstones_is_ingested_as_nothing(spark, workdir):
    envelope(spark, [("u", None, 0, 0, 0)]).write.parquet(os.path.join(workdir, "order_log.parquet"))
    typed = os.path.join(workdir, "typed")
    ingest.ingest_stream(spark, read_table_stream(spark, workdir, "order_log"), decode.decode_orders, typed,
                  os.path.join(workdir, "rejects"), os.path.join(workdir, "ck"))
    assert ingest.read_ingested(spark, typed, ["offset"]).count() == 0
