"""Ranked search against scores computed one by one, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from eventloom.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(documents: list[tuple], items: list[tuple], count: int) -> dict:
    held = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = {}
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 100 - 90 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scored += [(-score, doc)] if score > 0 else []
        found |= {(item, k + 1): (doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:count])}
    return found


@pytest.mark.parametrize("segment_bytes", [400, 64_000_000])
def test_best_documents_equal_brute_force(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(search, "BLOCK_ITEMS", 3)
    rng = random.Random(4)
    words = ["The", "the", "É", "漢字", "x1", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.choice([1, 5, 20, 200]))) for _ in range(150)]
    documents = list(enumerate([*texts, None, "", " .,\n", texts[0], texts[1], "long " * 20_000 + "w7"]))
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(8)] + [(8, None), (9, "absent"), (10, "the.THE")]
    frame = spark.createDataFrame([(i, t, "other") for i, t in documents], "doc_id long, text string, term string")
    index, held = search.build_index(frame.repartition(3), spark)
    found = search.search(index, held, spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == expected(documents, items, 4)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a word")], "item_id string, text string")
    index, held = search.build_index(documents, spark)
    assert search.search(index, held, items).count() == 0
    index, held = search.build_index(spark.createDataFrame([(1, "word"), (2, "b"), (2, "b")], "doc_id long, text string"), spark)
    assert [(r.item_id, r.doc_id) for r in search.search(index, held, items).collect()] == [(None, 1)]
    assert search.search(index, held, items.limit(0)).count() == 0


def test_indexing_takes_little_memory():
    rng = random.Random(5)
    texts = [" ".join(f"word{rng.randrange(3_000)}" for _ in range(500)) for _ in range(1_000)]
    index = lambda: list(search._segment(0, pa.array(range(len(texts))), pa.array(texts), len(texts), 500_000))
    index()  # what is imported on first use doesn't count
    tracemalloc.start()
    index()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * 500_000  # bytes for each word
