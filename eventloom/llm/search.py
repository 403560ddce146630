"""Rank documents for queries by the words they share, weighted by rarity and length.

The index is made of segments of neighbouring documents, so that no posting
ever moves to another task while indexing. In a segment, documents of equal
length normaliser form a stratum, and a term's documents are kept by stratum
and, in it, by how often they hold the term. A search computes the term's
impact once for each such run. The highest impacts of a stratum bound the
scores of its documents: the strata with the highest bounds are scored first,
and of the others only those that could still reach the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.shingles import slices
from eventloom.llm.store import Scratch

# Terms are runs of letters and digits; every character beyond ASCII counts as one.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SEGMENT_BYTES = 64_000_000
# Queries answered together by one task per segment.
BLOCK_ITEMS = 1_000

# One row per term of a segment. Its runs (stratum, tf, size) list documents of
# equal stratum and tf one after the other. The row without a term lists the
# segment's documents; the others name them by their place in that list.
INDEX = ("segment long, term string, stratum array<long>, tf array<long>, size array<int>, "
         "places array<int>, doc_ids array<long>")


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Consecutive lists of ``values``, each from its start to the next."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values, kind))


def _coded_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms in a row, as places in a list of distinct ones; the text each is in; and that list."""
    plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAP, " ")
    words = pc.split_pattern(plain, " ")
    coded = words.flatten().dictionary_encode()
    codes, owners = coded.indices.to_numpy(), pc.list_parent_indices(words).to_numpy()
    wanted = codes != pc.index(coded.dictionary, "").as_py()
    return codes[wanted], owners[wanted].astype(np.int32), coded.dictionary


def _segment(number: int, doc_ids: pa.Array, texts: pa.Array, documents: int, total: int) -> Iterator[pa.RecordBatch]:
    """The index rows of one segment; see INDEX. Numbers are kept short: a segment has millions of terms."""
    codes, owners, dictionary = _coded_terms(texts)
    lengths = np.bincount(owners, minlength=len(texts))
    strata = 100 - 90 + (90 * lengths * documents) // max(total, 1)
    order = np.argsort(strata, kind="stable")
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))

    keys = codes.astype(np.int64) * len(texts) + places[owners]
    del codes, owners
    keys, tf = np.unique(keys, return_counts=True)
    tf, terms, place = tf.astype(np.int32), (keys // len(texts)).astype(np.int32), (keys % len(texts)).astype(np.int32)
    del keys
    by_run = np.lexsort((tf, strata[order][place], terms))
    terms, place, tf = terms[by_run], place[by_run], tf[by_run]
    del by_run
    stratum = strata[order][place]
    new_term = np.diff(terms, prepend=-1) != 0
    run_starts = np.flatnonzero(new_term | (np.diff(stratum, prepend=-1) != 0) | (np.diff(tf, prepend=-1) != 0))
    firsts = np.flatnonzero(new_term)
    runs = np.searchsorted(run_starts, firsts)
    sizes = np.diff(np.append(run_starts, len(terms)))
    rows = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(firsts), number), pa.int64()), dictionary.take(pa.array(terms[firsts])),
        _lists(stratum[run_starts], runs, pa.int64()), _lists(tf[run_starts], runs, pa.int64()),
        _lists(sizes, runs, pa.int32()), _lists(place, firsts, pa.int32()),
        pa.nulls(len(firsts), pa.list_(pa.int64())),
    ], INDEX_NAMES)
    yield pa.RecordBatch.from_pylist(
        [{"segment": number, "doc_ids": doc_ids.take(pa.array(order)).to_pylist()}], rows.schema)
    yield rows


INDEX_NAMES = [column.split()[0] for column in INDEX.split(", ")]


def build_index(documents: DataFrame, spark: SparkSession) -> tuple[DataFrame, int]:
    """Index every whole text of ``documents`` (doc_id, text); returns the index and its number of documents with terms.

    A null or empty text has no terms. Repeated rows are documents of their own.
    """
    terms = F.regexp_count("text", F.lit(TERM)).cast("long")
    counted = documents.agg(F.count_if(terms > 0).alias("documents"), F.sum(terms).alias("terms")).first()
    held, total = counted["documents"], counted["terms"] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch.column("text"), SEGMENT_BYTES):
                yield from _segment(number, batch.column("doc_id").slice(first, len(texts)), texts, held, total)
                number += 1

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)
    return Scratch(spark, "search").keep(rows, "index"), held


def terms_of(text: Column) -> Column:
    """The distinct terms of a text; none for null."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({TERM})"), F.lit(1)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _best(stratum: np.ndarray, impact: np.ndarray, size: np.ndarray, start: np.ndarray, term: np.ndarray,
          places: np.ndarray, documents: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents that may be among the ``count`` best for one query.

    The arrays but ``places`` describe the runs of the query's terms.
    """
    strata, at = np.unique(stratum, return_inverse=True)
    cells, cell = np.unique(at * (term.max() + 1) + term, return_inverse=True)
    highest, held = np.zeros(len(cells), np.int64), np.bincount(cell, size)
    np.maximum.at(highest, cell, impact)
    cell_stratum = cells // (term.max() + 1)
    bounds, filled = np.zeros(len(strata), np.int64), np.zeros(len(strata), np.int64)
    np.add.at(bounds, cell_stratum, highest)
    np.maximum.at(filled, cell_stratum, held.astype(np.int64))  # at least so many documents have a score

    def score(chosen: np.ndarray) -> np.ndarray:
        runs = chosen[at]
        scores = np.zeros(documents, np.int64)
        np.add.at(scores, places[_ranges(start[runs], size[runs])], np.repeat(impact[runs], size[runs]))
        return scores

    order = np.argsort(-bounds, kind="stable")
    first = np.zeros(len(strata), bool)
    first[order[:np.searchsorted(np.cumsum(filled[order]), count) + 1]] = True
    scores = score(first)
    least = np.partition(scores, -count)[-count] if documents >= count else 0
    scores += score(~first & (bounds >= least))
    if documents > count:
        least = np.partition(scores, -count)[-count]
    found = np.flatnonzero((scores > 0) & (scores >= least))
    return found, scores[found]


def search(index: DataFrame, held: int, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` highest-scoring documents for every item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id, and documents with score 0 are left out. Rows of one item_id are one
    query; an item without terms, or whose terms no document holds, gives no row.
    """
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    wanted = (items.select("item_id", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"),
                           F.explode(terms_of(F.col("text"))).alias("term")).distinct())
    # A term's items are at most the items of a block.
    askers = wanted.groupBy("block", "term").agg(F.collect_list(F.struct("item_id")).alias("items"))
    postings = index.join(askers.select("term").distinct(), "term")
    held_by = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * held + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = askers.join(held_by, "term").select("block", "term", "items", weight.alias("weight")).where("weight > 0")
    listed = (index.where(F.col("term").isNull())
              .select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "segment", F.lit(0).cast("long").alias("weight"),
                      F.lit(None).cast(askers.schema["items"].dataType).alias("items"), *INDEX_NAMES[2:]))
    asked = weighted.join(index, "term").select(*listed.columns).unionByName(listed)
    item_type = items.schema["item_id"].dataType.simpleString()

    def best(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        is_list = pc.is_valid(rows.column("doc_ids"))
        doc_ids = rows.filter(is_list).column("doc_ids").combine_chunks().flatten()
        rows = rows.filter(pc.invert(is_list)).combine_chunks()
        flat = lambda name: pc.list_flatten(rows.column(name)).to_numpy().astype(np.int64)
        stratum, tf, size, places = map(flat, ("stratum", "tf", "size", "places"))
        owner = pc.list_parent_indices(rows.column("tf")).to_numpy()
        weights = rows.column("weight").to_numpy()
        impact = weights[owner] * ((1_000_000_000 * tf) // (1000 * tf + 8 * stratum))
        start = np.cumsum(size) - size
        terms: dict = {}
        for term, askers in enumerate(rows.column("items").to_pylist()):
            for asker in askers:
                terms.setdefault(asker["item_id"], []).append(term)
        firsts = np.searchsorted(owner, np.arange(len(rows) + 1))
        found = []
        for item, own in terms.items():
            own = np.array(own)
            runs = _ranges(firsts[own], firsts[own + 1] - firsts[own])
            at, scores = _best(stratum[runs], impact[runs], size[runs], start[runs], owner[runs], places,
                               len(doc_ids), count)
            found.append(pa.table({"item_id": pa.array([item] * len(at), schema.field("item_id").type),
                                   "doc_id": doc_ids.take(pa.array(at)), "score": scores}))
        return pa.concat_tables([schema.empty_table(), *found])

    schema = pa.schema([("item_id", {"bigint": pa.int64(), "int": pa.int32()}.get(item_type, pa.string())),
                        ("doc_id", pa.int64()), ("score", pa.int64())])
    found = asked.groupBy("block", "segment").applyInArrow(best, f"item_id {item_type}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index, held = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark)
    return search(index, held, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
