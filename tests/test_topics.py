"""Topics as tables (publish, replay) and consumer groups (delivery, commits, lag)."""

from __future__ import annotations

import json
import os

import pytest

from eventloom.jobs import orders as order_jobs
from eventloom.jobs import topics as topic_jobs
from eventloom.operators import changelog
from eventloom.sources import consumers
from eventloom.sources.tables import CONSUMER_OFFSETS, read_table

from helpers import at, collect, envelope
import model


def _records(spark, n, start=0):
    data = [(f"k{i % 3}".encode(), f"v{i}".encode(), at(i), i) for i in range(start, start + n)]
    return spark.createDataFrame(data, "key binary, value binary, timestamp timestamp, seq int")


def _check_dense(topic):
    by_part = {}
    for r in topic.collect():
        by_part.setdefault(r["partition"], []).append(r["offset"])
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    keys = {}
    for r in topic.collect():
        keys.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in keys.values()), "a key stays in one partition"


def _commits(spark, rows):
    return spark.createDataFrame(rows, CONSUMER_OFFSETS)


def test_consumer_delivers_unread_then_nothing_then_new(spark, workdir):
    log = envelope(spark, [("{\"value\":1}", "{\"value\":50}", p, o, o) for p in (0, 1) for o in range(4)])
    base = _commits(spark, [("g", "car-speed", 0, 2, at(0), None)])
    commits = os.path.join(workdir, "commits")
    first = topic_jobs.deliver_speeds(spark, log, base, commits, os.path.join(workdir, "d1"), "g")
    assert collect(first, "partition", "offset") == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]
    second = topic_jobs.deliver_speeds(spark, log, base, commits, os.path.join(workdir, "d2"), "g")
    assert second.count() == 0
    longer = log.unionByName(envelope(spark, [("{\"value\":1}", "{\"value\":60}", 0, 9, 9),
                                              ("{\"value\":1}", "{\"value\":60}", 1, 7, 9)]))
    third = topic_jobs.deliver_speeds(spark, longer, base, commits, os.path.join(workdir, "d3"), "g")
    assert collect(third, "partition", "offset") == [(0, 9), (1, 7)]
    fresh = topic_jobs.deliver_speeds(spark, longer, base, commits, os.path.join(workdir, "d4"), "other")
    assert fresh.count() == 10


def test_rewound_position_redelivers(spark, workdir):
    log = envelope(spark, [("{\"value\":1}", "{\"value\":50}", 0, o, o) for o in range(5)])
    base = _commits(spark, [("g", "car-speed", 0, 4, at(0), None), ("g", "car-speed", 0, 1, at(5), "rewind")])
    got = topic_jobs.deliver_speeds(spark, log, base, os.path.join(workdir, "c"), os.path.join(workdir, "d"), "g")
    assert collect(got, "offset") == [(1,), (2,), (3,), (4,)]


def test_consumer_positions_latest_commit_wins(spark):
    base = _commits(spark, [("g", "t", 0, 10, at(0), None), ("g", "t", 0, 5, at(9), "rewind"),
                            ("g", "t", 0, 7, at(9), None), ("h", "t", 1, 3, at(0), None)])
    got = changelog.consumer_positions(base)
    assert collect(got, "group_id", "partition", "committed_offset") == [("g", 0, 7), ("h", 1, 3)]


def test_consumer_lag_matches_brute_force(spark, sf001):
    got = {(r["group_id"], r["topic"], r["partition"]): r for r in topic_jobs.consumer_lag(spark, sf001).collect()}
    commits = model.rows(sf001, "consumer_offsets")
    latest = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        if k not in latest or (c["committed_at"], c["committed_offset"]) > (latest[k]["committed_at"], latest[k]["committed_offset"]):
            latest[k] = c
    logs = {"car-speed": model.rows(sf001, "speed_log"), "submitted-crawl-tasks": model.rows(sf001, "task_log")}
    expected = {}
    for (g, t, p), c in latest.items():
        if t in logs:
            offs = [r["offset"] for r in logs[t] if r["partition"] == p]
            expected[(g, t, p)] = (c["committed_offset"], max(offs) + 1 if offs else None,
                                   sum(1 for o in offs if o >= c["committed_offset"]))
    for (g, t) in {(g, t) for (g, t, _p) in expected}:
        for p in {r["partition"] for r in logs[t]}:
            if (g, t, p) not in expected:
                offs = [r["offset"] for r in logs[t] if r["partition"] == p]
                expected[(g, t, p)] = (None, max(offs) + 1, len(offs))
    assert {k: (r["committed_offset"], r["end_offset"], r["lag"]) for k, r in got.items()} == expected


def test_speed_publish_keys_stay_in_one_partition(spark, sf001):
    topic = topic_jobs.speed_publish(spark, sf001)
    _check_dense(topic)
    valid = [d for d in model.decoded(sf001, "speed_log", model.decode_speed) if d["valid"] and d["speed"] is not None]
    assert topic.count() == len(valid)


def test_lag_with_narrow_buckets_counts_exactly(spark):
    log = envelope(spark, [("k", "v", p, o, 0) for p in (0, 1) for o in (0, 1, 5, 6, 9, 14, 15, 40)])
    base = _commits(spark, [("g", "t", 0, 6, at(0), None), ("g", "t", 1, 0, at(0), None),
                            ("h", "t", 0, 41, at(0), None), ("h", "t", 0, 15, at(1), None)])
    positions = changelog.consumer_positions(base)
    for width in (1, 3, 7, 1 << 20):
        got = collect(consumers.lag(positions, {"t": log}, bucket=width),
                      "group_id", "partition", "committed_offset", "end_offset", "lag")
        assert got == [("g", 0, 6, 41, 5), ("g", 1, 0, 41, 8), ("h", 0, 15, 41, 2), ("h", 1, None, 41, 8)], width


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_speed_consumer_delivers_from_committed_positions(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    latest = {}
    for c in model.rows(tables_dir, "consumer_offsets"):
        if c["group_id"] == "speed-printer" and c["topic"] == "car-speed":
            k = c["partition"]
            if k not in latest or (c["committed_at"], c["committed_offset"]) > latest[k][0]:
                latest[k] = ((c["committed_at"], c["committed_offset"]), c["committed_offset"])
    expected = sorted((r["partition"], r["offset"]) for r in model.rows(tables_dir, "speed_log")
                      if r["offset"] >= latest.get(r["partition"], (None, 0))[1])
    assert collect(topic_jobs.speed_consumer(spark, tables_dir), "partition", "offset") == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replays_take_the_smallest_offsets_from_the_start(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    for name, job in (("speed_log", topic_jobs.speed_replay), ("order_log", order_jobs.orders_replay)):
        rows = sorted(r["offset"] for r in model.rows(tables_dir, name) if r["partition"] == 1 and r["offset"] >= 3)
        window = rows[:10]
        if name == "order_log":
            values = {r["offset"]: r["value"] for r in model.rows(tables_dir, name) if r["partition"] == 1}
            window = [o for o in window if values[o] is not None]
        got = collect(job(spark, tables_dir, partition=1, start_offset=3, count=10), "offset")
        assert got == [(o,) for o in window], name
