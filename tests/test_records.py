"""Record operators, encoders and the discount table over whole tables against the model."""

from __future__ import annotations

import json

import pytest

from eventloom.jobs import crawl, orders

from helpers import collect
import model


def _valid_orders(tables_dir):
    return [o for o in model.decoded(tables_dir, "order_log", model.decode_order) if o["valid"]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_lines_keep_order_repeats_and_text(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = sorted((o["partition"], o["offset"], i, p) for o in _valid_orders(tables_dir)
                      for i, p in enumerate(o["products"]))
    assert collect(orders.order_product_lines(spark, tables_dir), "partition", "offset", "position", "product") == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_expensive_orders_are_strictly_above_1000(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = sorted((o["partition"], o["offset"]) for o in _valid_orders(tables_dir) if o["amount"] > 1000)
    assert collect(orders.expensive_orders(spark, tables_dir), "partition", "offset") == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_by_order_id_keeps_null_user_keys(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = sorted((o["order_id"], o["partition"], o["offset"], o["user_key"]) for o in _valid_orders(tables_dir))
    got = collect(orders.orders_by_order_id(spark, tables_dir), "order_key", "partition", "offset", "user_key")
    assert got == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_discount_table_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = model.discount_table(model.decoded(tables_dir, "discount_log", model.decode_discount))
    got = {r["profile"]: r["factor"] for r in orders.discount_table(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tasks_json_round_trip(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = {d["oid"]: d for d in model.rows(tables_dir, "task_store")}
    got = crawl.tasks_json_encode(spark, tables_dir).collect()
    assert len(got) == sum(1 for d in docs.values() if d["url"] is not None and d["pattern"] is not None)
    for r in got:
        d = docs[r["oid"]]
        assert json.loads(r["key"].decode("utf-8")) == str(d["id"])
        value = json.loads(r["value"].decode("utf-8"))
        assert list(value) == ["id", "url", "pattern", "depth"]
        assert value == {"id": d["id"], "url": d["url"], "pattern": d["pattern"], "depth": d["depth"]}
        assert r["value"] == json.dumps(value, separators=(",", ":"), ensure_ascii=False).encode("utf-8")
