"""Plan shapes: replicated lookups, pushed filters, no cartesian products and
no Python evaluation in batch jobs."""

from __future__ import annotations

import re

import pytest

from eventloom.jobs import crawl, orders, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    orders.orders_with_discount, orders.paid_pairs, orders.unpaid_orders, orders.unenriched_orders,
    orders.profile_versions, orders.orders_by_order_id, topics.consumer_lag, crawl.crawl_pattern_match,
    crawl.task_get, crawl.unpublished_tasks, crawl.duplicate_publications, crawl.crawl_check_requests,
    orders.orphan_payments, crawl.task_outcome_history, orders.order_product_lines,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cartesian_product_or_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_discount_table_is_replicated(spark, sf0001):
    plan = _plan(orders.orders_with_discount(spark, sf0001))
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan


def test_interval_join_keys_on_order_and_time_bucket(spark, sf0001):
    plan = _plan(orders.order_payment_pairs(spark, sf0001))
    assert "_lb" in plan and "_rb" in plan


def test_page_bodies_are_not_shuffled(spark, sf0001):
    exchanges = [line for line in _plan(crawl.page_latest_fetch(spark, sf0001)).splitlines() if "ObjectHash" in line or "Exchange" in line]
    assert exchanges and not any("body#" in line for line in exchanges)


def test_lookup_by_id_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(crawl.tasks_find_by_id(spark, sf0001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,1)]" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(crawl.tasks_for_urls(spark, sf0001))
    assert "ReadSchema: struct<url:string>" in plan


def test_recommendations_are_not_shuffled_by_product(spark, sf0001):
    plan = _plan(orders.product_recommendations(spark, sf0001))
    assert re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+, product#", plan)
