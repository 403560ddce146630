"""Crawl requests, the task store, pattern checks, reconciliation and submission."""

from __future__ import annotations

import json
import os
import urllib.parse

import pytest
from pyspark.sql import functions as F

from eventloom.jobs import crawl as jobs
from eventloom.operators import changelog
from eventloom.plans import crawl as plan
from eventloom.sources import consumers
from eventloom.sources.tables import CRAWL_REQUESTS, FETCHED_PAGES, TASK_DOCUMENT

from helpers import at, collect
import model


def _requests(spark, uris):
    return spark.createDataFrame([(i, at(i), u) for i, u in enumerate(uris)], CRAWL_REQUESTS)


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, at(s), status, body) for i, (url, s, status, body) in enumerate(rows)],
                                 FETCHED_PAGES)


def _docs(spark, rows):
    return spark.createDataFrame(rows, TASK_DOCUMENT)


def test_pattern_is_a_literal_case_sensitive_substring(spark):
    pages = changelog.latest_fetches(_pages(spark, [("http://a", 0, 200, "abc")]))
    docs = _docs(spark, [("o1", 1, "http://a", "b", None), ("o2", 2, "http://a", "B", None),
                         ("o3", 3, "http://a", "a.c", None), ("o4", 4, "http://none", "b", None),
                         ("o5", 5, "http://a", "", None)])
    got = collect(plan.pattern_match(docs, pages), "oid", "status")
    assert got == [("o1", 200), ("o2", 404), ("o3", 404), ("o4", 500), ("o5", 200)]
    miss = plan.pattern_match(docs, pages).where(F.col("status") == 404).first()
    assert miss["message"] == "search pattern not found"


def test_latest_fetch_wins_and_failed_fetches_are_500(spark):
    pages = _pages(spark, [("http://a", 0, 200, "abc"), ("http://a", 5, 500, "error abc"),
                           ("http://b", 0, 200, None), ("http://c", 0, 200, "")])
    latest = changelog.page_latest_fetch(pages)
    assert collect(latest, "url", "status", "ok", "body_chars") == [
        ("http://a", 500, False, 9), ("http://b", 200, False, None), ("http://c", 200, True, 0)]
    docs = _docs(spark, [("o1", 1, "http://a", "abc", None), ("o2", 2, "http://c", "", None)])
    assert collect(plan.pattern_match(docs, changelog.latest_fetches(pages)), "oid", "status") == [
        ("o1", 500), ("o2", 200)]


def test_tasks_encode_as_compact_json(spark):
    docs = _docs(spark, [("o", 1, "u", "p", None), ("x", 2, None, "p", None)])
    rows = plan.encode_tasks(docs).collect()
    assert len(rows) == 1
    assert rows[0]["key"] == b'"1"'
    assert rows[0]["value"] == b'{"id":1,"url":"u","pattern":"p","depth":null}'


def _unpublished_model(tables_dir):
    published = set()
    for t in model.decoded(tables_dir, "task_log", model.decode_task):
        if t["value_valid"]:
            published.add((t["id"], t["url"], t["pattern"], t["depth"]))
    return [d["oid"] for d in model.rows(tables_dir, "task_store")
            if d["url"] is not None and d["pattern"] is not None
            and (d["id"], d["url"], d["pattern"], d["depth"]) not in published]


def test_task_runner_processes_from_position_and_commits(spark, sf001):
    first = jobs.task_runner(spark, sf001)
    commits = model.rows(sf001, "consumer_offsets")
    start = {}
    for c in commits:
        if c["group_id"] == "task-runner" and c["topic"] == "submitted-crawl-tasks":
            k = c["partition"]
            if k not in start or (c["committed_at"], c["committed_offset"]) > start[k][0]:
                start[k] = ((c["committed_at"], c["committed_offset"]), c["committed_offset"])
    expected = [(r["partition"], r["offset"]) for r in model.rows(sf001, "task_log")
                if r["offset"] >= start.get(r["partition"], (None, 0))[1]]
    assert collect(first, "partition", "offset") == sorted(expected)


def test_task_runner_second_run_over_same_table_returns_nothing(spark, workdir, sf001):
    log = spark.read.parquet(f"{sf001}/task_log.parquet")
    base = spark.read.parquet(f"{sf001}/consumer_offsets.parquet")
    latest = changelog.latest_fetches(spark.read.parquet(f"{sf001}/fetched_pages.parquet"))
    commits = os.path.join(workdir, "commits")
    for expected_empty in (False, True):
        positions = consumers.positions_from(spark, base, commits)
        out = os.path.join(workdir, f"out-{expected_empty}")
        plan.run_tasks(spark, log, positions, latest).write.parquet(out)
        checked = spark.read.parquet(out)
        assert (checked.count() == 0) is expected_empty
        consumers.commit(spark, checked, commits, plan.TASK_RUNNER_GROUP, plan.TASK_TOPIC)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_task_get_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    ids = {t["id"] for t in model.decoded(tables_dir, "task_log", model.decode_task) if t["value_valid"]}
    first = {}
    for d in model.rows(tables_dir, "task_store"):
        if d["id"] in ids and (d["id"] not in first or d["oid"] < first[d["id"]]["oid"]):
            first[d["id"]] = d
    expected = sorted((i, first[i]["oid"] if i in first else None) for i in ids)
    got = collect(jobs.task_get(spark, tables_dir), "id", "oid")
    assert got == expected
