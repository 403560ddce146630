"""Pack tokenised documents into training sequences of a fixed size."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.shingles import slices
from eventloom.llm.store import Scratch
from eventloom.llm.tokens import word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
# Pieces placed together by one task; the space lost at the end of a group is a few sequences.
GROUP_PIECES = 20_000
TEXT_BYTES = 24_000_000


def token_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``size`` ids.

    Returns doc_id, piece (from 0), start, length and the CRC-32 of the ids as
    little-endian 32-bit numbers; with ``with_ids`` also those bytes. A null or
    empty text has the end id only.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        closing = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in slices(batch.column("text"), TEXT_BYTES):
                ids, starts = encoder.encode(texts)
                data, rows = memoryview(ids.astype("<u4", copy=False)).cast("B"), []
                for doc_id, start, end in zip(doc_ids[first:], starts[:-1].tolist(), starts[1:].tolist()):
                    own = bytes(data[4 * start:4 * end]) + closing
                    for piece, at in enumerate(range(0, end - start + 1, size)):
                        part = own[4 * at:4 * (at + size)]
                        rows.append((doc_id, piece, at, len(part) // 4, zlib.crc32(part), part))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                shown = 5 + with_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns[:shown], kinds)], names[:shown])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECES + (", ids binary" if with_ids else ""))


def sum_of_squares_packing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in sequences of ``size``; returns each piece's sequence (from 0) and offset.

    Pieces come longest first. Each goes where the sum of the squared numbers
    of open sequences per gap becomes smallest, a new sequence included; of
    equal choices the smallest gap wins.
    """
    gaps = np.zeros(size + 1, np.int64)  # open sequences by free space
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    sequences, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        before, after = gaps[length:], gaps[:size + 1 - length]
        change = np.where(before > 0, 2 * (after - before) + 2, never)
        change[0] -= before[0] > 0  # a filled sequence is no longer open
        change[-1] = 2 * after[-1] + 1 if length < size else 0
        gap = length + int(change.argmin())
        if gap == size:
            sequence, used = used, used + 1
        else:
            sequence = open_by_gap[gap].pop()
            gaps[gap] -= 1
        sequences[row], offsets[row] = sequence, size - gap
        if gap > length:
            open_by_gap[gap - length].append(sequence)
            gaps[gap - length] += 1
    return sequences, offsets


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, which has a length of at most ``size``.

    Pieces are dealt evenly to groups of about GROUP_PIECES, each packed by one
    task; sequence ids are unique over all groups. Every column is kept and
    repeated rows are packed as rows of their own.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequences, offsets = sum_of_squares_packing(rows["length"].to_numpy(), size)
        return rows.drop(columns="_group").assign(sequence_id=(key[0] << 32) + sequences, offset=offsets)

    dealt = pieces.drop("sequence_id", "offset").withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def pack_documents(documents: DataFrame, spark: SparkSession, tokenizer: str, size: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``size`` ids as possible.

    Only documents longer than ``size`` are cut. Returns the pieces of
    ``token_pieces`` with sequence_id and offset.
    """
    pieces = Scratch(spark, "packing").keep(
        token_pieces(documents, tokenizer, size, with_ids=with_ids), "pieces")
    return pack(pieces, size)


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 2,048 ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark, default_tokenizer())
