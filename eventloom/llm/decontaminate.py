"""Find benchmark passages in training documents, a few replaced words included.

Fixed masks over a span of words ignore some positions. The hashes of the
others are joined between benchmark and documents, and around every hit the
aligned words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.shingles import mix, numbers, slices, text_bytes, word_hashes
from eventloom.llm.store import Scratch

# Spaced seeds: 1 is compared, 0 is ignored.
MASKS = ["111111", "1101011001", "11001010011", "1010011011"]
SPAN = max(map(len, MASKS))
# Texts of fewer words have masks of their own, with LEAST_WORDS compared words where possible.
OWN_MASKS_BELOW, LEAST_WORDS = 16, 6
# Words a benchmark text must have for documents to be dropped for it.
TELLING_WORDS = 5
# A passage is the same if of WINDOW aligned words in a row enough are equal; a
# shorter benchmark text is one window.
WINDOW = 20
CONTEXT = SPAN + 2 * WINDOW
PLACE = numbers(OWN_MASKS_BELOW, 11)
# The documents' seeds first meet a Bloom filter of the benchmark's, FILTER_WORDS
# 64-bit words (4 MB) for any benchmark.
FILTER_WORDS = 1 << 19


def own_masks(size: int, percent: int) -> list[str]:
    """Masks for texts of ``size`` words: one stays intact wherever up to ``100 - percent`` per cent are replaced.

    The words are cut into groups, and each mask ignores as many groups as
    words may be replaced. Ignored words at its ends are no part of a mask.
    """
    replaced = size * (100 - percent) // 100
    for count in range(replaced + 1, size + 1):
        groups = np.array_split(np.arange(size), count)
        ignored = [np.concatenate([np.empty(0, int), *some]) for some in combinations(groups, replaced)]
        if size - max(map(len, ignored)) >= min(LEAST_WORDS, size - replaced):
            break
    return sorted({"".join("0" if i in some else "1" for i in range(size)).strip("0") for some in ignored})


def _seeds(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """Hash of the compared words at every place where the mask fits."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    return mix(sum(words[i:i + count] * PLACE[i] for i, on in enumerate(mask) if on == "1") + np.uint64(salt))


def _around(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CONTEXT words around each place, 0 beyond the text."""
    padded = np.concatenate([np.zeros(WINDOW, np.uint64), words, np.zeros(CONTEXT, np.uint64)])
    return padded[at[:, None] + np.arange(CONTEXT)]


def _filter_place(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A seed's word in the Bloom filter and its two bits there."""
    bits = (np.uint64(1) << (seeds >> np.uint64(20) & np.uint64(63))) | (
        np.uint64(1) << (seeds >> np.uint64(26) & np.uint64(63)))
    return (seeds >> np.uint64(40)).astype(np.int64) % FILTER_WORDS, bits


def _hits(table: DataFrame, id_column: str, masks: list[tuple[str, int]], bloom=None) -> DataFrame:
    """Seeds of every text: seed, id, at (word number), words (around it), size (words in the text).

    ``masks`` has each mask with the size of the texts it is made for, 0 for any.
    With ``bloom`` texts of all sizes have the seeds of all masks, but only those
    that may be in it.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bloom is None else bloom.value
        for batch in batches:
            ids = batch.column(0)
            for first, texts in slices(batch.column(1)):
                words, _, starts = word_hashes(*text_bytes(texts))
                for salt, (mask, size) in enumerate(masks):
                    seeds = _seeds(words, mask, salt)
                    at = np.arange(len(seeds))
                    if known is not None:
                        word, bits = _filter_place(seeds)
                        at = np.flatnonzero(known[word] & bits == bits)
                    text = np.searchsorted(starts, at, "right") - 1
                    inside = at + len(mask) <= starts[text + 1]
                    if known is None and size:
                        inside &= starts[text + 1] - starts[text] == size
                    at, text = at[inside], text[inside]
                    found, cuts = np.unique(text, return_index=True)
                    for number, own in zip(found.tolist(), np.split(at, cuts[1:])):
                        start, end = starts[number], starts[number + 1]
                        around = _around(words[start:end], own - start)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(seeds[own].view(np.int64)), pa.array([ids[first + number].as_py()] * len(own),
                                                                          pa.int64()),
                            pa.array(own - start), pa.array([row.tobytes() for row in around], pa.binary()),
                            pa.array(np.full(len(own), end - start))], ["seed", "id", "at", "words", "size"])

    return table.select(F.col(id_column).cast("long"), "text").mapInArrow(
        search, "seed long, id long, at long, words binary, size long")


def _overlaps(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            matrix = lambda c: np.frombuffer(b"".join(rows[c]), np.uint64).reshape(-1, CONTEXT)
            item = matrix("item_words")
            equal = np.cumsum((item == matrix("words")) & (item != 0), axis=1)
            equal = np.concatenate([np.zeros((len(rows), 1), np.int64), equal], axis=1)
            window = np.minimum(WINDOW, rows["size"].to_numpy())
            best = (equal[:, WINDOW:] - equal[:, :-WINDOW]).max(axis=1, initial=0)
            yield rows.assign(equal_words=best)[best * 100 >= percent * window][
                ["doc_id", "item_id", "at", "equal_words"]]

    return compare


def contaminated(documents: DataFrame, benchmark: DataFrame, spark: SparkSession, percent: int = 80) -> DataFrame:
    """Benchmark texts found in documents: doc_id, item_id, word (of the first hit) and equal_words.

    A document has an item if, aligned at some seed hit, at least ``percent``
    per cent of WINDOW words in a row are equal; for an item with fewer words,
    of all its words. Words are compared in lower case. Null and empty texts match nothing;
    null ids are left out; rows that share an id count as one.
    """
    scratch = Scratch(spark, "decontaminate")
    items = benchmark.where("item_id is not null").select("item_id", "text")
    short = sorted(r[0] for r in items.select(word_count(F.col("text")).alias("n")).where(
        (F.col("n") > 0) & (F.col("n") < OWN_MASKS_BELOW)).distinct().collect())
    masks = [(mask, 0) for mask in MASKS] + [(mask, size) for size in short for mask in own_masks(size, percent)]
    seeds = scratch.keep(_hits(items, "item_id", masks).where(
        F.col("size") >= 1), "seeds")
    words = np.zeros(FILTER_WORDS, np.uint64)
    found = seeds.select("seed").distinct().select(
        F.pmod(F.shiftrightunsigned("seed", 40), F.lit(FILTER_WORDS)).alias("word"),
        *[F.shiftrightunsigned("seed", s).bitwiseAND(63).cast("int").alias(f"b{s}") for s in (20, 26)])
    one = lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), F.col(b))
    filled = found.groupBy("word").agg(F.bit_or(one("b20").bitwiseOR(one("b26"))).alias("bits")).toPandas()
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    hits = _hits(documents.where("doc_id is not null"), "doc_id", masks, spark.sparkContext.broadcast(words))
    pairs = hits.select("seed", F.col("id").alias("doc_id"), "at", "words").join(seeds.select(
        "seed", F.col("id").alias("item_id"), F.col("words").alias("item_words"), "size"), "seed")
    return pairs.mapInPandas(_overlaps(percent), "doc_id long, item_id long, at long, equal_words long").groupBy(
        "doc_id", "item_id").agg(F.min("at").alias("word"), F.max("equal_words").alias("equal_words"))


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), ""))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, spark: SparkSession,
                      least_words: int = TELLING_WORDS) -> DataFrame:
    """The rows of ``documents`` in which no benchmark text was found; columns stay as they are.

    Benchmark texts of fewer than ``least_words`` words drop no document: they
    are found in many that have nothing to do with the benchmark.
    """
    telling = benchmark.where(word_count(F.col("text")) >= least_words)
    found = contaminated(documents, telling, spark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark passages in the whole documents table."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"), spark)
