"""Decoders: every JSON edge case, and whole tables against the Python model."""

from __future__ import annotations

import pytest

from eventloom.jobs import topics as topic_jobs
from eventloom.operators import decode
from eventloom.sources.tables import read_table

from helpers import envelope
import model

ORDER = '{"orderId":"o1","user":"u1","products":["a","b"],"amount":12.5}'

# (value text, valid?) for order values; the invalid ones are made up for the
# test to cover each way a value can be malformed.
ORDER_CASES = [
    (ORDER, True),
    ('  ' + ORDER + ' \n', True),
    ('{"orderId":"o1","user":"u1","products":[],"amount":0}', True),
    ('{"orderId":"o1","user":"u1","products":["a","a"],"amount":"17.30"}', True),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1,"extra":{"x":[1,{"y":2}]}}', True),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1,"amount":2}', True),
    ('{"orderId":"o1","user":"u1","products":["Tasse «grün» 0,5 l"],"amount":1e3}', True),
    ('{"orderId":"o1","user":"u1","products":["a"]', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1} }', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1}x', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1}{"b":2}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1},1]}', False),
    ("{'orderId':'o1','user':'u1','products':[],'amount':1}", False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":"12.5\\n"}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1}\u0085', False),
    ('', False),
    ('   ', False),
    ('[1]', False),
    ('"text"', False),
    ('{"orderId":"o1","user":"u1","products":["a"]}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":null}', False),
    ('{"orderId":"o1","user":"u1","products":"a","amount":1}', False),
    ('{"orderId":"o1","user":"u1","products":["a",null],"amount":1}', False),
    ('{"orderId":"o1","user":"u1","products":["a",1],"amount":1}', False),
    ('{"orderId":1,"user":"u1","products":["a"],"amount":1}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":"1e3"}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":01}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":NaN}', False),
    ('{"orderId":"o1","user":"u1","products":["a"],"amount":1,"amount":"x"}', False),
]


def test_order_json_cases(spark):
    records = [("u", v, 0, i, i) for i, (v, _) in enumerate(ORDER_CASES)]
    records.append(("u", None, 0, 999, 0))
    out = {r["offset"]: r for r in decode.decode_orders(envelope(spark, records)).collect()}
    assert 999 not in out, "a tombstone gives no row"
    for i, (value, valid) in enumerate(ORDER_CASES):
        row = out[i]
        assert row["valid"] is valid, value
        assert (row["error"] is None) is valid, value
        if not valid:
            assert row["order_id"] is None and row["amount"] is None
    assert out[3]["amount"] == pytest.approx(17.3)
    assert out[5]["amount"] == 2.0, "a repeated field keeps its last value"
    assert out[6]["products"] == ["Tasse «grün» 0,5 l"]
    assert out[2]["products"] == []


def test_non_utf8_value_is_invalid(spark):
    df = envelope(spark, [("u", b'{"orderId":"\xff","user":"u","products":[],"amount":1}', 0, 0, 0)])
    row = decode.decode_orders(df).collect()[0]
    assert row["valid"] is False


def test_strict_decoder_fails_on_invalid_and_passes_valid(spark):
    good = envelope(spark, [("u", ORDER, 0, 0, 0), ("u", None, 0, 1, 0)])
    assert decode.strict(decode.decode_orders(good), "order").count() == 1
    bad = envelope(spark, [("u", ORDER, 0, 0, 0), ("u", "{bad", 1, 7, 0)])
    with pytest.raises(Exception, match="invalid order record"):
        decode.strict(decode.decode_orders(bad), "order").count()


def test_profiles_are_raw_text(spark):
    df = envelope(spark, [("u1", "GOLD ", 0, 0, 0), ("u1", "", 0, 1, 0), ("u1", None, 0, 2, 0),
                          ("u1", b"\xc3\x28", 0, 3, 0), ("u1", "Prémium★", 0, 4, 0)])
    out = {r["offset"]: r for r in decode.decode_profiles(df).collect()}
    assert out[0]["profile"] == "GOLD " and out[0]["valid"]
    assert out[1]["profile"] == "" and out[1]["valid"]
    assert out[2]["is_delete"] and out[2]["valid"] and out[2]["profile"] is None
    assert not out[3]["valid"] and out[3]["profile"] is None
    assert out[4]["profile"] == "Prémium★"


def test_speed_cases(spark):
    cases = [
        ('{"value":1}', '{"value":70}', True, 1, 70),
        ('{"value":"2"}', '{"value":"80"}', True, 2, 80),
        ('{"value":1}', '{"value":70.5}', False, 1, None),
        ('{"value":1}', '{"value":70.0}', True, 1, 70),
        ('{"value":1}', '{"value":-5}', True, 1, -5),
        ('{"value":1}', '{"value":1200}', True, 1, 1200),
        ('{"value":1}', None, True, 1, None),
        (None, '{"value":70}', False, None, 70),
        ('{"value":1}', '{}', False, 1, None),
        ('{"value":1}', '{"value":3000000000}', False, 1, None),
        ('{bad', '{"value":70}', False, None, 70),
    ]
    df = envelope(spark, [(k, v, 0, i, i) for i, (k, v, *_rest) in enumerate(cases)])
    out = {r["offset"]: r for r in decode.decode_speeds(df).collect()}
    for i, (_k, _v, valid, car, speed) in enumerate(cases):
        assert (out[i]["valid"], out[i]["car_id"], out[i]["speed"]) == (valid, car, speed), cases[i]


def test_task_cases(spark):
    value = '{"id":17,"url":"u","pattern":"p","depth":2}'
    cases = [
        ('"17"', value, True),
        ('"17"', '{"id":17,"url":"u","pattern":"p"}', True),
        ('"17"', '{"id":17,"url":"u","pattern":"p","depth":null}', True),
        ('"18"', value, True),
        ('17', value, False),
        ('"x"', value, False),
        (None, value, False),
        ('"17"', None, False),
        ('"17"', '{"id":"17","url":"u","pattern":"p"}', False),
        ('"17"', '{"id":17,"url":"u","pattern":"p","depth":1.5}', False),
        ('"17"', '{"id":17,"url":"u"}', False),
    ]
    df = envelope(spark, [(k, v, 0, i, i) for i, (k, v, _) in enumerate(cases)])
    out = {r["offset"]: r for r in decode.decode_tasks(df).collect()}
    for i, (_k, _v, valid) in enumerate(cases):
        assert out[i]["valid"] is valid, cases[i]
    assert out[0]["task_key"] == "17" and out[0]["depth"] == 2
    assert out[1]["depth"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_match_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = {(d["partition"], d["offset"]): d for d in model.decoded(tables_dir, "order_log", model.decode_order)}
    got = {(r["partition"], r["offset"]): r for r in decode.decode_orders(read_table(spark, tables_dir, "order_log")).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert g["valid"] == e["valid"], (k, e)
        if e["valid"]:
            assert (g["order_id"], g["user_id"], g["products"]) == (e["order_id"], e["user_id"], e["products"])
            assert g["amount"] == pytest.approx(e["amount"], rel=1e-12)
        assert g["user_key"] == e["user_key"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_other_topics_match_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    checks = [
        ("payment_log", decode.decode_payments, model.decode_payment, ["valid", "order_id", "status", "order_key"]),
        ("profile_log", decode.decode_profiles, model.decode_profile, ["valid", "profile", "is_delete", "user_key"]),
        ("discount_log", decode.decode_discounts, model.decode_discount, ["valid", "profile", "factor", "is_delete"]),
        ("speed_log", decode.decode_speeds, model.decode_speed, ["valid", "car_id", "speed"]),
        ("task_log", decode.decode_tasks, model.decode_task,
         ["valid", "value_valid", "id", "url", "pattern", "depth", "task_key"]),
    ]
    for name, spark_decoder, model_decoder, cols in checks:
        expected = {(d["partition"], d["offset"]): d for d in model.decoded(tables_dir, name, model_decoder)}
        got = {(r["partition"], r["offset"]): r.asDict() for r in spark_decoder(read_table(spark, tables_dir, name)).collect()}
        assert got.keys() == expected.keys(), name
        for k, e in expected.items():
            for c in cols:
                if e["valid"] or e.get("value_valid") or c in ("valid", "value_valid", "is_delete") \
                        or c.endswith("_key"):
                    assert got[k][c] == e.get(c), (name, k, c, got[k], e)


def test_rejects_table_holds_every_invalid_record_once(spark, sf001):
    names = {"order_log": model.decode_order, "payment_log": model.decode_payment,
             "profile_log": model.decode_profile, "discount_log": model.decode_discount,
             "speed_log": model.decode_speed, "task_log": model.decode_task}
    expected = set()
    for name, decoder in names.items():
        raw = {(r["partition"], r["offset"]): r for r in model.rows(sf001, name)}
        for d in model.decoded(sf001, name, decoder):
            if not d["valid"]:
                r = raw[(d["partition"], d["offset"])]
                expected.add((r["topic"], r["partition"], r["offset"], r["key"], r["value"]))
    got = topic_jobs.decode_rejects(spark, sf001).collect()
    assert len(got) == len(expected)
    assert {(r["topic"], r["partition"], r["offset"], r["raw_key"], r["raw_value"]) for r in got} == expected
    assert all(r["reason"] for r in got)
