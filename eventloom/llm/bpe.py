"""Encode whole texts with a byte-pair vocabulary and decode them again.

A text is normalised and its word ends are marked; from then on it is one
string whose tokens depend on its bytes alone. A long string is cut in half
again and again, the halves are encoded apart, and a window of tokens around
each cut is encoded anew, growing until its first and last token agree with the
halves. The result is exact: a row of tokens is the encoding of its bytes if
every two neighbours are, and the window checks the pairs at its edges.

Texts of more than ``PART_CHARS`` characters are spread over tasks: their parts
are encoded in parallel and joined two by two.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.packing import default_tokenizer
from eventloom.llm.shingles import slices
from eventloom.llm.tokens import byte_of_symbol

WORD_END = "</w>"
# Normalised text has no upper-case letters: A ends a word, the letters after it stand for special tokens.
END = "A"
# Characters encoded in one go.
LEAF_CHARS = 16_384
# Characters of one text encoded by one task.
PART_CHARS = 1_000_000
BATCH_BYTES = 16_000_000
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _is_odd(text: str) -> bool:
    """Whether Python and the vocabulary's library may split or lower-case ``text`` differently.

    So they do with separators that str.split takes for white space, with
    characters that Python's tables lack, and with text to be composed.
    """
    return (any(c in "\x1c\x1d\x1e\x1f" or unicodedata.category(c) == "Cn" for c in set(text))
            or not unicodedata.is_normalized("NFC", text))


class TreeTokenizer:
    """Encodes texts with the tokenizer file at ``path``: a byte-level BPE with word ends, in lower case."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(pattern.replace("\\s", " ")).findall
        marks = {token["content"]: chr(ord(END) + i) for i, token in enumerate(spec["added_tokens"], 1)}
        self._marks = marks
        self._specials = re.compile("(" + "|".join(map(re.escape, marks)) + ")")
        byte_of = byte_of_symbol()
        vocabulary, ranks = spec["model"]["vocab"], {}
        for token, number in vocabulary.items():
            if token not in marks:
                ends = token.endswith(WORD_END) and token != WORD_END
                ranks[bytes(byte_of[c] for c in token.removesuffix(WORD_END)) + END.encode() * ends] = number
        ranks |= {mark.encode(): vocabulary.get(token) or added["id"]
                  for (token, mark), added in zip(marks.items(), spec["added_tokens"])}
        above = "".join(marks.values())
        self._encoding = tiktoken.Encoding(
            "marked", pat_str=f"[{above}]|[^{END}{above}]*{END}|[^{END}{above}]+", mergeable_ranks=ranks,
            special_tokens={})
        names = {number: token for token, number in vocabulary.items()}
        names |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)])
        self.numbers = pa.array([str(i) for i in range(max(names) + 1)])

    def _words(self, text: str) -> str:
        """One stretch without special tokens: its words, each ended by END, without white space."""
        if _is_odd(text):
            text = self._library.normalizer.normalize_str(text)
            words = [text[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)]
        else:  # lower case character by character: no final sigma
            pieces = self._pieces
            words = [w if w.isalpha() else END.join(pieces(w)) for w in text.replace("Σ", "σ").lower().split()]
        return END.join([*words, ""])

    def mark(self, text: str | None) -> str:
        """The normalised text with marked word ends and special tokens; empty for a null or blank text."""
        if not text:
            return ""
        if "<|" not in text:
            return self._words(text)
        return "".join(self._marks.get(part) or self._words(part) for part in self._specials.split(text))

    def encode(self, marked: str) -> np.ndarray:
        """Ids of marked text, or of any part of it."""
        if len(marked) <= LEAF_CHARS:
            return self._encoding.encode_to_numpy(marked, disallowed_special=())
        half = len(marked) // 2
        return self.join(self.encode(marked[:half]), self.encode(marked[half:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of two neighbouring parts as one."""
        if not len(left) or not len(right):
            return np.concatenate([left, right])
        reach = 4
        while True:
            start, stop = max(0, len(left) - reach), min(reach, len(right))
            reach *= 2
            window = self._encoding.decode_bytes([*left[start:].tolist(), *right[:stop].tolist()])
            try:
                ids = self._encoding.encode_to_numpy(window.decode(), disallowed_special=())
            except UnicodeDecodeError:  # an edge lies within a character
                continue
            if (start == 0 or ids[0] == left[start]) and (stop == len(right) or ids[-1] == right[stop - 1]):
                return np.concatenate([left[:start], ids, right[stop:]])


@functools.lru_cache(maxsize=1)
def tree_tokenizer(path: str) -> TreeTokenizer:
    """The tokenizer of this Python process, loaded once."""
    return TreeTokenizer(path)


def decode(tokenizer: TreeTokenizer, ids: np.ndarray) -> str:
    """The tokens' own text with a space between them; special tokens are kept."""
    return " ".join(tokenizer.names.take(pa.array(ids)).to_pylist())


def _digests(tokenizer: TreeTokenizer, doc_ids: pa.Array, encoded: list[np.ndarray]) -> pa.RecordBatch:
    offsets = pa.array(np.cumsum([0, *map(len, encoded)]).astype(np.int32))
    ids = pa.array(np.concatenate([*encoded, np.empty(0, np.uint32)]).astype(np.uint32))

    def hashes(strings: pa.Array) -> pa.Array:
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, strings.take(ids)), " ")
        return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())

    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array([len(e) for e in encoded], pa.int64()), hashes(tokenizer.numbers), hashes(tokenizer.names)],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(documents: DataFrame, tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Encode and decode every whole text of ``documents`` (doc_id, text).

    Returns per row doc_id, n_tokens, ids_sha256 (of the decimal ids with a
    space between them) and decoded_sha256 (of the decoded text). A null or
    empty text has no tokens; repeated rows give repeated rows; other columns
    are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.char_length("text") > part_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_tokenizer(tokenizer)
        for batch in batches:
            for first, part in slices(batch.column("text"), BATCH_BYTES):
                encoded = [encoder.encode(encoder.mark(text)) for text in part.to_pylist()]
                yield _digests(encoder, batch.column("doc_id").slice(first, len(part)), encoded)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_tokenizer(tokenizer)
        for batch in batches:
            for doc_id, number, text in zip(*(column.to_pylist() for column in batch.columns)):
                marked = encoder.mark(text)
                for place, start in enumerate(range(0, max(1, len(marked)), part_chars)):
                    yield pa.RecordBatch.from_pylist([{
                        "doc_id": doc_id, "number": number, "place": place,
                        "marked": marked[start:start + part_chars]}], cut_schema)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_tokenizer(tokenizer)
        for batch in batches:
            for i, text in enumerate(batch.column("marked")):
                ids = encoder.encode(text.as_py()).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, 1) for c in range(3)), pa.array([ids], pa.binary())],
                    ["doc_id", "number", "place", "ids"])

    def join_parts(parts: pa.Table) -> pa.Table:
        encoder = tree_tokenizer(tokenizer)
        encoded = [np.frombuffer(ids, "<u4") for ids in parts.sort_by("place").column("ids").to_pylist()]
        while len(encoded) > 1:
            encoded = [encoder.join(*encoded[i:i + 2]) if i + 1 < len(encoded) else encoded[i]
                       for i in range(0, len(encoded), 2)]
        return pa.Table.from_batches([_digests(encoder, parts.column("doc_id").combine_chunks()[:1], encoded)])

    cut_schema = pa.schema([("doc_id", pa.int64()), ("number", pa.int64()), ("place", pa.int32()),
                            ("marked", pa.string())])
    parts = (texts.where(is_long).select("doc_id", F.monotonically_increasing_id().alias("number"), "text")
             .mapInArrow(cut, "doc_id long, number long, place int, marked string")
             .repartition("number", "place")
             .mapInArrow(encode_parts, "doc_id long, number long, place int, ids binary"))
    return texts.where(~is_long).mapInArrow(whole, DIGESTS).unionByName(
        parts.groupBy("number").applyInArrow(join_parts, DIGESTS))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
