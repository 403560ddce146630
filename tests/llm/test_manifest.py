"""The manifest against a tree built by plain loops, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventloom.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    shown = [None if v is None else str(v) for v in row]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in shown))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and, for each, its siblings."""
    siblings, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for run in runs:
            for i in range(run, min(run + 3, len(nodes))):
                for leaf in held[i]:
                    siblings[leaf].append("".join(nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != i))
        held = [sum(held[i:i + 3], []) for i in runs]
        nodes = [sha("".join(nodes[i:i + 3])) for i in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r) for r in sorted(r for r in rows if r[1] == s)]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return {r[0]: (leaf_of(r), trees[s][0], root, sha("".join(trees[s][1][i] + above[k])))
            for k, s in enumerate(sources) for i, r in enumerate(sorted(r for r in rows if r[1] == s))}


@pytest.mark.parametrize("levels", [1, 9])
def test_tree_equals_plain_loops(spark, levels):
    ids = [-40_000, -1, 0, 5, 7, 32_767, 32_768, 99_999, 10**12, *range(100, 120)]
    sources = [None, "", "b", "a", "é"]
    rows = [(i, sources[k % 7 % 5], None if k % 3 else "en", k, [None, "", "line\nline", "ü"][k % 4])
            for k, i in enumerate(ids)]
    documents = spark.createDataFrame([(*r, "other", 3) for r in rows], SCHEMA)
    text = F.translate("text", "\n", "")
    found = manifest.prove(documents.select(
        "doc_id", "source", manifest.leaf_hash().alias("leaf"), manifest.leaf_hash(text).alias("claimed")),
        spark, levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in rows if r[4] and "\n" in r[4]}
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_repeated_contending_and_unnamed_rows(spark):
    schema = "doc_id long, source string, leaf string, claimed string"
    rows = [(1, "a", "11", "11"), (1, "a", "11", "11"), (1, "a", "22", "22"), (None, "a", "33", "33"), (2, "a", "44", "44")]
    found = manifest.prove(spark.createDataFrame(rows, schema), spark).collect()
    root = sha("1144")
    assert sorted((r.leaf, r.root, r.verified) for r in found if r.root) == [
        ("11", root, True), ("11", root, True), ("44", root, True)]
    assert sorted((r.leaf, r.verified) for r in found if not r.root) == [("22", False), ("33", False)]
    assert manifest.prove(spark.createDataFrame([], schema), spark).count() == 0
