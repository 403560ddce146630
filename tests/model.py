"""A brute-force, single-process model of the record semantics, used as the
oracle in tests. It decodes with Python's strict ``json`` module and answers
every question by plain loops over whole tables, independently of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse
from collections import defaultdict

import pyarrow.parquet as pq

DECIMAL_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
INTEGER_TEXT = re.compile(r"^-?[0-9]+$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)
INVALID = object()


def rows(tables_dir: str, name: str) -> list[dict]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    out = table.to_pylist()
    for r in out:
        for k, v in list(r.items()):
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return out


def _reject_constant(name):
    raise ValueError(name)


def json_object(raw: bytes | None):
    """The dict held by raw bytes, or INVALID."""
    if raw is None:
        return INVALID
    try:
        text = raw.decode("utf-8")
        value = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return INVALID
    return value if isinstance(value, dict) else INVALID


def is_str(v) -> bool:
    return isinstance(v, str)


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decimal_number(v):
    if is_number(v):
        return float(v)
    if is_str(v) and DECIMAL_TEXT.fullmatch(v):
        return float(v)
    return None


def whole(v, bounds, allow_text):
    if is_number(v):
        if isinstance(v, float) and not v.is_integer():
            return None
        n = int(v)
    elif allow_text and is_str(v) and INTEGER_TEXT.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if bounds[0] <= n <= bounds[1] else None


def text(raw: bytes | None):
    return None if raw is None else raw.decode("utf-8", errors="surrogateescape")


def decode_order(r: dict) -> dict | None:
    """None for tombstones; else a row with valid and the typed fields."""
    if r["value"] is None:
        return None
    doc = json_object(r["value"])
    out = {"partition": r["partition"], "offset": r["offset"], "user_key": text(r["key"]),
           "ts": r["timestamp"], "valid": False}
    if doc is INVALID:
        return out
    products = doc.get("products")
    ok = (is_str(doc.get("orderId")) and is_str(doc.get("user"))
          and isinstance(products, list) and all(is_str(p) for p in products)
          and decimal_number(doc.get("amount")) is not None)
    if ok:
        out.update(valid=True, order_id=doc["orderId"], user_id=doc["user"], products=products,
                   amount=decimal_number(doc["amount"]))
    return out


def decode_payment(r: dict) -> dict | None:
    if r["value"] is None:
        return None
    doc = json_object(r["value"])
    out = {"partition": r["partition"], "offset": r["offset"], "order_key": text(r["key"]),
           "ts": r["timestamp"], "valid": False}
    if doc is not INVALID and is_str(doc.get("orderId")) and is_str(doc.get("status")):
        out.update(valid=True, order_id=doc["orderId"], status=doc["status"])
    return out


def decode_profile(r: dict) -> dict:
    out = {"partition": r["partition"], "offset": r["offset"], "user_key": text(r["key"]),
           "ts": r["timestamp"], "is_delete": r["value"] is None, "profile": None}
    if r["value"] is None:
        out["valid"] = True
        return out
    try:
        out["profile"] = r["value"].decode("utf-8")
        out["valid"] = True
    except UnicodeDecodeError:
        out["valid"] = False
    return out


def decode_discount(r: dict) -> dict:
    out = {"partition": r["partition"], "offset": r["offset"], "profile_key": text(r["key"]),
           "ts": r["timestamp"], "is_delete": r["value"] is None, "profile": None, "factor": None}
    if r["value"] is None:
        out["valid"] = True
        return out
    doc = json_object(r["value"])
    ok = doc is not INVALID and is_str(doc.get("profile")) and decimal_number(doc.get("amount")) is not None
    out["valid"] = ok
    if ok:
        out.update(profile=doc["profile"], factor=decimal_number(doc["amount"]))
    return out


def decode_speed(r: dict) -> dict:
    def boxed(raw):
        doc = json_object(raw)
        if doc is INVALID or "value" not in doc:
            return None
        return whole(doc["value"], INT32, allow_text=True)

    car = boxed(r["key"]) if r["key"] is not None else None
    speed = boxed(r["value"]) if r["value"] is not None else None
    valid = car is not None and (r["value"] is None or speed is not None)
    return {"partition": r["partition"], "offset": r["offset"], "ts": r["timestamp"],
            "car_id": car, "speed": speed, "valid": valid}


def decode_task(r: dict) -> dict:
    """valid: key and value decode; value_valid: the value decodes."""
    out = {"partition": r["partition"], "offset": r["offset"], "ts": r["timestamp"],
           "valid": False, "value_valid": False}
    key_ok = False
    if r["key"] is not None:
        try:
            key = json.loads(r["key"].decode("utf-8"))
            key_ok = is_str(key) and bool(INTEGER_TEXT.fullmatch(key)) and INT64[0] <= int(key) <= INT64[1]
        except (UnicodeDecodeError, ValueError):
            key_ok = False
    if key_ok:
        out["task_key"] = key
    doc = json_object(r["value"]) if r["value"] is not None else INVALID
    if doc is INVALID:
        return out
    task_id = whole(doc.get("id"), INT64, allow_text=False)
    depth_raw = doc.get("depth")
    depth = None if depth_raw is None else whole(depth_raw, INT32, allow_text=False)
    if task_id is None or not is_str(doc.get("url")) or not is_str(doc.get("pattern")):
        return out
    if depth_raw is not None and depth is None:
        return out
    out.update(value_valid=True, valid=key_ok, id=task_id, url=doc["url"], pattern=doc["pattern"],
               depth=depth)
    return out


def decoded(tables_dir: str, name: str, decoder) -> list[dict]:
    return [d for d in (decoder(r) for r in rows(tables_dir, name)) if d is not None]


# Changelog tables ------------------------------------------------------------

def profile_table(profiles: list[dict]) -> dict[str, dict]:
    latest: dict[str, dict] = {}
    for p in profiles:
        if not p["valid"] or p["user_key"] is None:
            continue
        cur = latest.get(p["user_key"])
        if cur is None or (p["offset"], p["partition"]) > (cur["offset"], cur["partition"]):
            latest[p["user_key"]] = p
    return {k: v for k, v in latest.items() if not v["is_delete"]}


def discount_table(discounts: list[dict]) -> dict[str, float]:
    latest: dict[str, dict] = {}
    for d in discounts:
        if not d["valid"] or d["profile_key"] is None:
            continue
        cur = latest.get(d["profile_key"])
        if cur is None or (d["offset"], d["partition"]) > (cur["offset"], cur["partition"]):
            latest[d["profile_key"]] = d
    return {k: v["factor"] for k, v in latest.items() if not v["is_delete"]}


def profile_at(profiles_by_key: dict[str, list[dict]], key: str, ts) -> str | None:
    """The profile current at ts: greatest (ts, offset, partition) at or before it."""
    best = None
    for p in profiles_by_key.get(key, []):
        if p["ts"] <= ts and (best is None or (p["ts"], p["offset"], p["partition"]) >
                              (best["ts"], best["offset"], best["partition"])):
            best = p
    if best is None or best["is_delete"]:
        return None
    return best["profile"]


def profiles_by_key(profiles: list[dict]) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = defaultdict(list)
    for p in profiles:
        if p["valid"] and p["user_key"] is not None:
            out[p["user_key"]].append(p)
    return out


# The order job ---------------------------------------------------------------

def priced_orders(tables_dir: str) -> list[dict]:
    orders = [o for o in decoded(tables_dir, "order_log", decode_order) if o["valid"]]
    by_key = profiles_by_key(decoded(tables_dir, "profile_log", decode_profile))
    factors = discount_table(decoded(tables_dir, "discount_log", decode_discount))
    out = []
    for o in orders:
        if o["user_key"] is None:
            continue
        profile = profile_at(by_key, o["user_key"], o["ts"])
        if profile is None or profile not in factors:
            continue
        out.append(dict(o, profile=profile, factor=factors[profile], amount=o["amount"] * factors[profile]))
    return out


def pairs(orders: list[dict], payments: list[dict], window=dt.timedelta(minutes=5)) -> list[tuple]:
    by_key: dict[str, list[dict]] = defaultdict(list)
    for p in payments:
        if p["valid"] and p["order_key"] is not None:
            by_key[p["order_key"]].append(p)
    out = []
    for o in orders:
        for p in by_key.get(o["order_id"], []):
            if abs(p["ts"] - o["ts"]) <= window:
                out.append((o, p))
    return out


def paid_orders(tables_dir: str) -> list[tuple]:
    priced = priced_orders(tables_dir)
    payments = decoded(tables_dir, "payment_log", decode_payment)
    return [(o, p) for o, p in pairs(priced, payments) if p["status"] == "PAID"]


# Crawl requests and pages --------------------------------------------------

BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def _percent_decode(raw: str):
    if BAD_ESCAPE.search(raw):
        return None
    try:
        return urllib.parse.unquote_plus(raw, errors="strict")
    except UnicodeDecodeError:
        return None


def validate_request(uri: str) -> dict:
    """valid, url, pattern, depth and, for rejects, whether a required parameter is missing."""
    params: dict[str, list] = defaultdict(list)
    if "?" in uri:
        for part in uri.split("?", 1)[1].split("&"):
            if not part:
                continue
            name_raw, _, value_raw = part.partition("=")
            name = _percent_decode(name_raw)
            if name is not None:
                params[name].append(_percent_decode(value_raw))
    out = {"valid": False, "url": None, "pattern": None, "depth": None, "missing": None}
    for name in ("url", "pattern"):
        values = params.get(name, [])
        if not values:
            out["missing"] = name
            return out
        if len(values) > 1 or values[0] is None:
            return out
    depth = None
    if "depth" in params:
        values = params["depth"]
        if len(values) > 1 or values[0] is None or not INT_TEXT.fullmatch(values[0]):
            return out
        depth = int(values[0])
        if not INT32[0] <= depth <= INT32[1]:
            return out
    out.update(valid=True, url=params["url"][0], pattern=params["pattern"][0], depth=depth)
    return out


def latest_pages(tables_dir: str) -> dict[str, dict]:
    latest: dict[str, dict] = {}
    for p in rows(tables_dir, "fetched_pages"):
        cur = latest.get(p["url"])
        if cur is None or (p["fetched_at"], p["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
            latest[p["url"]] = p
    for p in latest.values():
        p["ok"] = p["status"] == 200 and p["body"] is not None
    return latest


def page_status(pages: dict[str, dict], url: str, pattern: str) -> tuple[int, int | None]:
    page = pages.get(url)
    if page is None:
        return 500, None
    if not page["ok"]:
        return 500, page["fetch_id"]
    return (200 if pattern in page["body"] else 404), page["fetch_id"]


def reached(pages: dict[str, dict], task: dict) -> dict[str, int]:
    """The urls a task reaches within its depth, with their fewest hops."""
    if task["url"] is None or task["pattern"] is None or (task["depth"] or 0) < 0:
        return {}
    hops, frontier = {task["url"]: 0}, [task["url"]]
    for hop in range(1, (task["depth"] or 0) + 1):
        links = [v for u in frontier if u in pages and pages[u]["ok"]
                 for v in re.findall(r'href="([^"]*)"', pages[u]["body"])]
        frontier = [v for v in dict.fromkeys(links) if v not in hops]
        hops |= dict.fromkeys(frontier, hop)
        if not frontier:
            break
    return hops


def crawl_to_depth(tables_dir: str) -> set[tuple]:
    pages = latest_pages(tables_dir)
    return {(d["oid"], u, h) for d in rows(tables_dir, "task_store") for u, h in reached(pages, d).items()
            if u in pages and pages[u]["ok"] and d["pattern"] in pages[u]["body"]}
