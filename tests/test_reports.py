"""Report and planning jobs against plain loops over the whole small tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventloom.jobs import crawl, orders, streams, topics
from eventloom.sources.tables import read_stream_dir, read_table
from eventloom.streaming import speeds

import model
from helpers import collect, land


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)



def test_repriced_orders(spark, folder):
    profiles = model.profiles_by_key(model.decoded(folder, "profile_log", model.decode_profile))
    discounts = model.decoded(folder, "discount_log", model.decode_discount)
    now, history = model.discount_table(discounts), defaultdict(list)
    for d in discounts:
        if d["valid"] and d["profile_key"] is not None:
            history[d["profile_key"]].append(d)
    wanted = {}
    for o in model.decoded(folder, "order_log", model.decode_order):
        profile = model.profile_at(profiles, o["user_key"], o["ts"]) if o["valid"] and o["user_key"] is not None else None
        if profile is not None:
            past = [d for d in history[profile] if d["ts"] <= o["ts"]]
            then = max(past, key=lambda d: (d["ts"], d["offset"], d["partition"]))["factor"] if past else None
            if then != now.get(profile):
                wanted[o["partition"], o["offset"]] = (profile, then, now.get(profile))
    found = orders.repriced_orders(spark, folder).collect()
    assert {(r.partition, r.offset): (r.profile, r.factor_then, r.factor_now) for r in found} == wanted
    assert all(r.difference is None if None in (r.factor_then, r.factor_now)
               else r.difference == pytest.approx(r.amount * (r.factor_now - r.factor_then)) for r in found)


def test_revenue_by_day(spark, folder):
    first = {}
    for o, p in model.paid_orders(folder):
        key = (max(o["ts"], p["ts"]), o["partition"], o["offset"])
        if o["order_id"] not in first or key < first[o["order_id"]][0]:
            first[o["order_id"]] = (key, o)
    wanted = defaultdict(lambda: [0, 0.0])
    for key, o in first.values():
        wanted[key[0].date(), o["profile"]][0] += 1
        wanted[key[0].date(), o["profile"]][1] += o["amount"]
    found = orders.paid_revenue_by_day(spark, folder).collect()
    assert {(r.day, r.profile): r.orders for r in found} == {k: n for k, (n, _) in wanted.items()}
    assert all(r.revenue == pytest.approx(wanted[r.day, r.profile][1]) for r in found)


def test_products_bought_together_and_recommended(spark, folder):
    baskets, owned = defaultdict(set), defaultdict(set)
    for o in model.decoded(folder, "order_log", model.decode_order):
        if o["valid"]:
            baskets[o["order_id"]] |= set(o["products"])
            if o["user_key"] is not None:
                owned[o["user_key"]] |= set(o["products"])
    alone = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    wanted = {pair: (n, alone[pair[0]], alone[pair[1]]) for pair, n in both.items() if n * 1000 >= len(baskets)}
    found = orders.products_bought_together(spark, folder).collect()
    assert {(r.product_a, r.product_b): (r.orders, r.orders_a, r.orders_b) for r in found} == wanted
    assert all(r.lift == pytest.approx(r.orders * len(baskets) / (r.orders_a * r.orders_b)) for r in found)

    partners = defaultdict(list)
    for (a, b), (n, n_a, n_b) in wanted.items():
        partners[a].append((b, n / n_a))
        partners[b].append((a, n / n_b))
    advice = {}
    for user, products in owned.items():
        best = {}
        for q in products:
            for p, share in partners[q]:
                if p not in products:
                    best[p] = min(best.get(p, (0, "")), (-share, q))
        for place, (share, product, why) in enumerate(sorted((s, p, q) for p, (s, q) in best.items())[:10], 1):
            advice[user, place] = (product, pytest.approx(-share), why)
    found = orders.product_recommendations(spark, folder).collect()
    assert {(r.user_id, r.position): (r["product"], r.score, r.because_of) for r in found} == advice


def test_crawl_frontier(spark, folder):
    pages, documents, hops = model.latest_pages(folder), Counter(), {}
    for task in model.rows(folder, "task_store"):
        for url, hop in model.reached(pages, task).items():
            if url not in pages or not pages[url]["ok"]:
                documents[url] += 1
                hops[url] = min(hop, hops.get(url, hop))
    wanted = sorted((u, n, hops[u], pages[u]["status"] if u in pages else None) for u, n in documents.items())
    assert collect(crawl.crawl_frontier(spark, folder), "url", "documents", "hops", "last_status") == wanted


def test_page_ranks(spark, folder):
    pages = {u: p["body"] for u, p in model.latest_pages(folder).items() if p["ok"]}
    links = {u: {v for v in re.findall(r'href="([^"]*)"', body) if v != u} for u, body in pages.items()}
    urls = set(pages).union(*links.values())
    rank = dict.fromkeys(urls, 1 / len(urls))
    for _ in range(120):
        lost = sum(rank[u] for u in urls if not links.get(u))
        new = dict.fromkeys(urls, (0.15 + 0.85 * lost) / len(urls))
        for u, targets in links.items():
            for v in targets:
                new[v] += 0.85 * rank[u] / len(targets)
        rank = new
    links_in = Counter(v for targets in links.values() for v in targets)
    found = crawl.page_ranks(spark, folder).collect()
    assert {r.url: (r.links_in, r.links_out, r.crawled) for r in found} == {
        u: (links_in[u], len(links.get(u, ())), u in pages) for u in urls}
    assert all(r.rank == pytest.approx(rank[r.url], rel=1e-3) for r in found)


def test_speed_streams_do_not_depend_on_their_cuts(spark, workdir, folder):
    readings = [r for r in model.decoded(folder, "speed_log", model.decode_speed) if r["valid"] and r["speed"] is not None]
    days, state, notices = defaultdict(list), {}, []
    for r in sorted(readings, key=lambda r: (r["partition"], r["offset"])):
        days[r["car_id"], r["ts"].date()].append(r["speed"])
        ts, above = state.get((r["partition"], r["car_id"]), (r["ts"], False))
        if r["ts"] >= ts:
            if r["speed"] > 80 and not above:
                notices.append((r["partition"], r["offset"], r["car_id"], r["speed"]))
            state[r["partition"], r["car_id"]] = (r["ts"], r["speed"] > 80)
    log = read_table(spark, folder, "speed_log")
    changes, sent, landing = (os.path.join(workdir, n) for n in ("changes", "sent", "landing"))
    os.makedirs(landing)
    for i, part in enumerate([log.where("offset < 300"), log.where("offset >= 300")]):  # each run resumes
        land(part, f"{landing}/{i}.parquet")
        speeds.maintain_daily_speeds(spark, read_stream_dir(spark, landing, "speed_log"), changes, f"{workdir}/ck1")
        speeds.notify_drivers(spark, read_stream_dir(spark, landing, "speed_log"), sent, f"{workdir}/ck2")
    wanted = {k: (len(v), pytest.approx(sum(v) / len(v)), min(v), max(v)) for k, v in days.items()}
    for found in (speeds.daily_speeds(spark, changes), streams.car_speeds_by_day_stream(spark, folder)):
        assert {(r.car_id, r.day): (r.readings, r.avg_speed, r.min_speed, r.max_speed) for r in found.collect()} == wanted
    for found in (spark.read.parquet(sent), streams.driver_notifications_stream(spark, folder)):
        assert collect(found, "partition", "offset", "car_id", "speed") == notices


def test_topic_health(spark, folder):
    wanted = defaultdict(Counter)
    decoders = {"order_log": model.decode_order, "payment_log": model.decode_payment, "profile_log": model.decode_profile,
                "discount_log": model.decode_discount, "speed_log": model.decode_speed, "task_log": model.decode_task}
    for name, decoder in decoders.items():
        newest, seen = {}, set()
        for r in sorted(model.rows(folder, name), key=lambda r: (r["partition"], r["offset"])):
            day = wanted[r["topic"], r["timestamp"].date()]
            content, row = (r["partition"], r["key"], r["value"], r["timestamp"]), decoder(r)
            day["records"] += 1
            day["rejects"] += row is not None and not row["valid"]
            day["deletions"] += r["value"] is None
            day["repeats"] += content in seen
            seen.add(content)
            before = newest.get(r["partition"], r["timestamp"])
            day["late"] += before - r["timestamp"] > dt.timedelta(hours=24)
            newest[r["partition"]] = max(before, r["timestamp"])
    found = topics.topic_health_by_day(spark, folder).collect()
    names = ["records", "rejects", "deletions", "repeats", "late"]
    assert {(r.topic, r.day): [r[n] for n in names] for r in found} == {
        k: [day[n] for n in names] for k, day in wanted.items()}


def test_order_products(spark, folder):
    wanted = sorted((o["partition"], o["offset"], o["products"])
                    for o in model.decoded(folder, "order_log", model.decode_order) if o["valid"])
    assert collect(orders.order_products(spark, folder), "partition", "offset", "products") == wanted
