"""Crawl jobs over whole tables against the Python model."""

from __future__ import annotations

import pytest

from eventloom.jobs import crawl as jobs

import model


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_validation_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = {r["request_id"]: model.validate_request(r["request_uri"])
                for r in model.rows(tables_dir, "crawl_requests")}
    got = {r["request_id"]: r for r in jobs.crawl_request_validate(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for rid, e in expected.items():
        g = got[rid]
        assert g["valid"] == e["valid"], (rid, e, g)
        if e["valid"]:
            assert (g["url"], g["pattern"], g["depth"]) == (e["url"], e["pattern"], e["depth"])
            assert g["status"] is None and g["message"] is None
        else:
            assert g["status"] == 400 and g["message"]
            if e["missing"]:
                assert g["message"] == f"Invalid value for: query parameter {e['missing']} (missing)"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_requests_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    pages = model.latest_pages(tables_dir)
    expected = {}
    for r in model.rows(tables_dir, "crawl_requests"):
        v = model.validate_request(r["request_uri"])
        expected[r["request_id"]] = model.page_status(pages, v["url"], v["pattern"]) if v["valid"] else (400, None)
    got = {r["request_id"]: (r["status"], r["fetch_id"]) for r in jobs.crawl_check_requests(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crawl_to_depth_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {(r["oid"], r["url"], r["hops"]) for r in jobs.crawl_to_depth(spark, tables_dir).collect()}
    assert got == model.crawl_to_depth(tables_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_task_outcome_history_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    fetches = model.rows(tables_dir, "fetched_pages")
    expected = set()
    for d in model.rows(tables_dir, "task_store"):
        if d["url"] is None or d["pattern"] is None:
            continue
        for f in fetches:
            if f["url"] == d["url"]:
                ok = f["status"] == 200 and f["body"] is not None
                status = 500 if not ok else (200 if d["pattern"] in f["body"] else 404)
                expected.add((d["oid"], f["fetch_id"], status))
    got = {(r["oid"], r["fetch_id"], r["status"]) for r in jobs.task_outcome_history(spark, tables_dir).collect()}
    assert got == expected and expected
