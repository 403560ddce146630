"""Near-duplicate documents by tensored MinHash banding, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.groups import connect, shared_keys
from eventloom.llm.shingles import numbers, shingle_sets
from eventloom.llm.store import Scratch

# Two collections of BANDS keys of ROWS minhashes each; every pair of a key from
# either makes a table key: BANDS * BANDS tables of 2 * ROWS minhashes for only
# 2 * BANDS * ROWS computed ones. Two documents with similarity s share a table
# with probability (1 - (1 - s ** ROWS) ** BANDS) ** 2: 0.999 at 0.85.
BANDS, ROWS = 8, 3
MULTIPLY, ADD = numbers(2 * BANDS * ROWS, 3), numbers(2 * BANDS * ROWS, 4)
JOIN = numbers(ROWS, 5)
SIGNATURE = "doc_id long, n_shingles long, set_key binary, left array<long>, right array<long>"


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(MULTIPLY), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 20_000):
        part = shingles[start:start + 20_000, None]
        least = np.minimum(least, (part * MULTIPLY + ADD).min(axis=0))
    return (least.reshape(-1, ROWS) * JOIN).sum(axis=1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(np.array([shingles.sum(), (shingles * (shingles >> np.uint64(7))).sum()],
                                 np.uint64).tobytes())
            bands.append(_band_keys(shingles))
        ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
        table = np.array(bands, np.int64).reshape(-1, 2 * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.ListArray.from_arrays(ends, pa.array(table[:, :BANDS].ravel())),
             pa.ListArray.from_arrays(ends, pa.array(table[:, BANDS:].ravel()))],
            ["doc_id", "n_shingles", "set_key", "left", "right"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *sets])))],
            ["doc_id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` per cent of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def _linkable(x: Column, y: Column, percent: int) -> Column:
    """Whether sets with these sizes, of which at most ``common`` shingles can be in the other one, can be similar enough."""
    shared = F.least(x["common"], y["common"])
    return 100 * shared >= percent * (x["size"] + y["size"] - shared)


def _rare_shingles(ids: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of the sets of ``ids`` (id): key, id and info, the numbers for ``_linkable``.

    With all sets in the same order, rarest shingles first, two sets have no more
    in common than either holds from their first common shingle on. Similar sets
    therefore have it near their beginning, and only that part is returned. It
    leaves out shingles that no other set has.
    """
    texts = sets.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").select(
        F.struct("doc_id", F.xxhash64("shingles").alias("set")).alias("owner"), "shingles").distinct()
    held = texts.select("owner", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders"))
    ordered = held.join(holders, "shingle").groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shingles"))
    placed = ordered.select("owner", F.size("shingles").cast("long").alias("size"), F.posexplode("shingles").alias("place", "at"))
    common = F.col("size") - F.col("place")
    return placed.where((100 * common >= percent * F.col("size")) & (F.col("at.holders") > 1)).select(
        F.col("at.shingle").alias("key"), F.col("owner.doc_id").alias("id"), F.struct("size", common.alias("common")).alias("info"))


def near_duplicates(documents: DataFrame, spark: SparkSession, percent: int = 85) -> DataFrame:
    """Group documents that are linked by similar sets of five-word shingles.

    Returns one row per row of ``documents``: doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links, itself included) and kept
    (whether it is that document). Two documents are linked when their sets'
    intersection is at least ``percent`` per cent of the union.

    Documents with equal sets become one class before any comparison, and the
    classes that share a table key are connected without comparing all pairs: of
    those that stay apart, only sets that share a rare shingle are compared with
    each other, which similar sets always do.

    Null or empty texts are linked with nothing. Rows with the same doc_id
    count as one document; a row with a null doc_id forms no links of its own
    and has its class's component, or null when there is none. Other columns
    of ``documents`` are ignored.
    """
    scratch = Scratch(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = scratch.keep(texts.mapInArrow(_signatures, SIGNATURE), "signatures")
    classes = (signatures.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_key")
               .agg(F.min_by(F.struct("left", "right"), "doc_id").alias("bands"), F.min("doc_id").alias("id")))
    keys = F.flatten(F.transform("bands.left", lambda x, i: F.transform(
        "bands.right", lambda y, j: F.xxhash64(x, i, y, j))))
    members = scratch.keep(shared_keys(classes.select(
        F.explode(keys).alias("key"), "id", F.struct(F.col("n_shingles").alias("size"), F.col("n_shingles").alias("common")).alias("info"))), "members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = scratch.keep(texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        _sets, "doc_id long, shingles array<long>"), "sets")
    found = connect(
        members, lambda x, y: _linkable(x, y, percent), lambda pairs: _confirmed(pairs, sets, percent), scratch,
        lambda ids: _rare_shingles(ids, sets, percent)).withColumnRenamed("node", "id")

    components = classes.select("n_shingles", "set_key", "id").join(found, "id", "left").select(
        "n_shingles", "set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signatures.select("doc_id", "n_shingles", "set_key").join(
        components, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def keep_first(documents: DataFrame, spark: SparkSession, percent: int = 80) -> DataFrame:
    """Keep one row of every group of near duplicates: one with the group's smallest doc_id.

    Rows with a null doc_id are kept, and so are documents without words.
    Repeated rows of a kept doc_id all stay.
    """
    groups = near_duplicates(documents, spark, percent)
    dropped = groups.where("not kept and doc_id is not null").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark)
