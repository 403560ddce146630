"""Write a tokenised corpus in training order, as binary shards that can be read from any place.

Every sequence gets a slot by a keyed permutation of the sequence numbers, so
the order is shuffled over the whole corpus without sorting by random numbers,
and the sequence of any slot can be computed from the key. A shard holds a
range of slots; each record has the same size, so a slot's bytes are found by
multiplication and an interrupted reader goes on where it stopped.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.packing import TEXT_BYTES, default_tokenizer
from eventloom.llm.shingles import slices
from eventloom.llm.store import Scratch
from eventloom.llm.tokens import word_tokenizer
from eventloom.llm.web_archive import open_file

ROUNDS = 4
SHARD_SEQUENCES = 8_192  # 32 MB of 2,048 ids of two bytes


def permuted(number: Column, count: int, key: int) -> Column:
    """The place of ``number`` (0 to count - 1) in a permutation of these numbers that ``key`` selects.

    A Feistel network permutes the next even power of two; results beyond the
    count are permuted again until they fall below it.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low = (1 << half) - 1

    def once(value: Column) -> Column:
        for turn in range(ROUNDS):
            right = value.bitwiseAND(low)
            mixed = F.shiftright(value, half).bitwiseXOR(F.xxhash64(right, F.lit(key), F.lit(turn)).bitwiseAND(low))
            value = F.shiftleft(right, half).bitwiseOR(mixed)
        return value

    # At most three of four values lie beyond the count, so 200 walks always suffice in practice.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(200)), once(number.cast("long")),
                         lambda value, _: F.when(value < count, value).otherwise(once(value)))
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("no slot found")))


def token_sequences(documents: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """Cut the ids of all documents, each closed by ``end_id``, into sequences of ``size`` two-byte ids.

    Documents follow each other without gaps; only the last sequence of a task
    is filled up with ``end_id``. Returns task, number (from 0 in each task),
    first_doc_id and last_doc_id (of the documents in it) and ids. Null and
    empty texts have the end id only.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = word_tokenizer(tokenizer), uuid.uuid4().hex, 0
        rest, rest_docs = np.empty(0, "<u2"), np.empty(0, np.int64)

        def rows(ids: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            table, owners = ids.reshape(-1, size), docs.reshape(-1, size)
            return pa.RecordBatch.from_arrays(
                [pa.array([task] * len(table), pa.string()), pa.array(np.arange(number, number + len(table))),
                 pa.array(owners[:, 0]), pa.array(owners[:, -1]),
                 pa.array([r.tobytes() for r in table], pa.binary())],
                ["task", "number", "first_doc_id", "last_doc_id", "ids"])

        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(-1).to_numpy()
            for first, texts in slices(batch.column("text"), TEXT_BYTES):
                ids, starts = encoder.encode(texts)
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("the tokenizer has ids that don't fit two bytes")
                ids = np.insert(ids.astype("<u2"), starts[1:], end_id)
                docs = np.repeat(doc_ids[first:first + len(texts)], np.diff(starts) + 1)
                ids, docs = np.concatenate([rest, ids]), np.concatenate([rest_docs, docs])
                full = len(ids) // size * size
                if full:
                    yield rows(ids[:full], docs[:full])
                number += full // size
                rest, rest_docs = ids[full:], docs[full:]
        if len(rest):
            missing = size - len(rest)
            yield rows(np.append(rest, np.full(missing, end_id, "<u2")), np.append(rest_docs, [rest_docs[-1]] * missing))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "task string, number long, first_doc_id long, last_doc_id long, ids binary")


def write_shards(documents: DataFrame, spark: SparkSession, folder: str, tokenizer: str, size: int = 2_048,
                 key: int = 1) -> DataFrame:
    """Write the corpus below ``folder`` and return where every sequence is.

    Returns slot (0 to the number of sequences - 1, in training order), shard
    (path), position (of its first byte there), ids_crc32, first_doc_id and
    last_doc_id (-1 for a null doc_id). A repeated task writes a new file; only
    those in the result count. Repeated rows are documents of their own, and
    other columns are ignored. The order depends on the key and the input only,
    as long as Spark splits the input in the same way.
    """
    sequences = token_sequences(documents, tokenizer, size)
    scratch = Scratch(spark, "token-shards")
    sequences.write.option("compression", "zstd").parquet(scratch.path("sequences"))
    sequences = spark.read.schema(sequences.schema).parquet(scratch.path("sequences"))
    # One row per task: the number of its first sequence in the corpus. Tasks follow each other by what they hold.
    opening = F.min_by(F.struct("first_doc_id", "last_doc_id", F.xxhash64("ids")), "number")
    tasks = sequences.groupBy("task").agg(F.count("*").alias("n"), opening.alias("opening")).orderBy(
        "opening").select("task", "n").toPandas()
    count = int(tasks["n"].sum())
    bases = spark.createDataFrame(pd.DataFrame({
        "task": tasks["task"].astype(str), "base": tasks["n"].cumsum() - tasks["n"]}), "task string, base long")
    slots = sequences.join(F.broadcast(bases), "task").withColumn(
        "slot", permuted(F.col("base") + F.col("number"), count, key)).drop("task", "base", "number")
    shards = -(-count // SHARD_SEQUENCES) or 1

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, file, path, at = None, None, "", 0
        for rows in batches:
            number = rows["slot"] // SHARD_SEQUENCES
            for own, part in rows.groupby(number, sort=True):
                if own != shard:
                    if file:
                        file.close()
                    shard, at = own, 0
                    path = f"{folder}/shard-{own:08d}-{uuid.uuid4().hex[:8]}.bin"
                    file = open_file(path, write=True)
                file.write(b"".join(part["ids"]))
                places = at + np.arange(len(part)) * 2 * size
                at += len(part) * 2 * size
                yield part.assign(shard=path, position=places, ids_crc32=part["ids"].map(zlib.crc32)).drop(
                    columns="ids")
        if file:
            file.close()

    ranges = slots.withColumn("_shard", F.floor(F.col("slot") / SHARD_SEQUENCES).cast("int")).repartitionById(
        shards, "_shard").drop("_shard").sortWithinPartitions("slot")
    return scratch.keep(ranges.select("slot", "first_doc_id", "last_doc_id", "ids").mapInPandas(
        write, "slot long, first_doc_id long, last_doc_id long, shard string, position long, ids_crc32 long"), "placed")


def read_from(placed: DataFrame, slot: int, count: int, size: int = 2_048) -> Iterator[np.ndarray]:
    """The ids of ``count`` sequences from ``slot`` on, read from the shards in ``placed``."""
    shards = placed.groupBy(F.floor(F.col("slot") / SHARD_SEQUENCES).alias("n")).agg(F.first("shard").alias("path"))
    wanted = shards.where(F.col("n").between(slot // SHARD_SEQUENCES, (slot + count - 1) // SHARD_SEQUENCES))
    for number, path in wanted.orderBy("n").collect():
        first = max(slot, number * SHARD_SEQUENCES)
        last = min(slot + count, (number + 1) * SHARD_SEQUENCES)
        with open_file(path) as file:
            file.seek((first - number * SHARD_SEQUENCES) * 2 * size)
            data = file.read((last - first) * 2 * size)
        yield from np.frombuffer(data, "<u2").reshape(-1, size)


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole documents table in training order and report every sequence's place."""
    return write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark,
                        Scratch(spark, "corpus-shards").dir, default_tokenizer())
