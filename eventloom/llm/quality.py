"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded, learned gated
attention weighs the passages, and the weighted sum is scored. Labels exist
for documents only; the attention learns which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.shingles import mix, slices, text_bytes, word_hashes

PASSAGE_BYTES = 400
# Groups of bytes whose shares describe a passage; all other bytes form one more group.
BYTE_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",",
               "!?", ";:", "'\"", "-_", "|", "/\\", "()[]{}<>", "@#$%^&*+=~`"]
GROUP_OF_BYTE = np.full(256, len(BYTE_GROUPS))
for _number, _group in enumerate(BYTE_GROUPS):
    GROUP_OF_BYTE[list(_group.encode())] = _number
FEATURES = len(BYTE_GROUPS) + 4

# Labelled documents used for training at most, those with the smallest id hashes, and their longest text.
TRAINING_DOCUMENTS = 10_000
TRAINING_CHARS = 200_000
HIDDEN, ATTENTION, EPOCHS, BATCH = 16, 8, 12, 128


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages in a row, and where each text's passages begin.

    A text has a passage for every PASSAGE_BYTES bytes it begins, an empty one too.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    firsts = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // PASSAGE_BYTES)))])
    count = int(firsts[-1])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    passage = firsts[owner] + (np.arange(len(data)) - offsets[owner]) // PASSAGE_BYTES
    groups = len(BYTE_GROUPS) + 1
    shares = np.bincount(passage * groups + GROUP_OF_BYTE[data], minlength=count * groups).reshape(count, groups)
    length = np.maximum(1, shares.sum(axis=1))
    words, starts, _ = word_hashes(data, offsets)
    of_word = passage[starts]
    total = np.bincount(of_word, minlength=count)
    repeated = np.bincount(of_word[1:], (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1]), count)
    # The word's hash, headed by its passage's number: distinct ones are counted after one sort.
    distinct = np.unique((of_word.astype(np.uint64) << np.uint64(32)) | (mix(words) >> np.uint64(32)))
    kinds = np.bincount((distinct >> np.uint64(32)).astype(np.int64), minlength=count)
    some = np.maximum(1, total)
    return np.column_stack([shares / length[:, None], repeated / some, kinds / some,
                            total * 5 / length]).astype(np.float32), firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Passage encoder, gated attention and document score, trained with Adam."""

    def __init__(self, features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.01
        shapes = {"encode": (FEATURES, HIDDEN), "bias": (HIDDEN,), "value": (HIDDEN, ATTENTION),
                  "gate": (HIDDEN, ATTENTION), "weight": (ATTENTION,), "score": (HIDDEN,), "base": ()}
        self.p = {k: draw.normal(0, 0.3, s) if s else np.array(0.0) for k, s in shapes.items()}
        first, second, step = dict.fromkeys(shapes, 0.0), dict.fromkeys(shapes, 0.0), 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(labels))
            for start in range(0, len(order), BATCH):
                docs = order[start:start + BATCH]
                sizes = firsts[docs + 1] - firsts[docs]
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - firsts[docs], sizes)
                step += 1
                for k, slope in self._slopes(features[rows], bounds, labels[docs]).items():
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.p[k] = self.p[k] - 0.01 * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _forward(self, features: np.ndarray, firsts: np.ndarray) -> tuple:
        p, starts, sizes = self.p, firsts[:-1], np.diff(firsts)
        x = (features - self.mean) / self.scale
        hidden = np.tanh(x @ p["encode"] + p["bias"])
        value, gate = np.tanh(hidden @ p["value"]), _sigmoid(hidden @ p["gate"])
        energy = (value * gate) @ p["weight"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        document = np.add.reduceat(hidden * attention[:, None], starts)
        return x, hidden, value, gate, attention, document, _sigmoid(document @ p["score"] + p["base"])

    def _slopes(self, features: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict:
        p, sizes = self.p, np.diff(firsts)
        x, hidden, value, gate, attention, document, score = self._forward(features, firsts)
        error = (score - labels) / len(labels)
        to_hidden = np.repeat(error, sizes)[:, None] * p["score"]
        pull = (to_hidden * (hidden - np.repeat(document, sizes, axis=0))).sum(axis=1) * attention
        to_value = pull[:, None] * p["weight"] * gate * (1 - value ** 2)
        to_gate = pull[:, None] * p["weight"] * value * gate * (1 - gate)
        to_input = (to_hidden * attention[:, None] + to_value @ p["value"].T + to_gate @ p["gate"].T) * (
            1 - hidden ** 2)
        return {"encode": x.T @ to_input, "bias": to_input.sum(axis=0), "value": hidden.T @ to_value,
                "gate": hidden.T @ to_gate, "weight": (value * gate).T @ pull, "score": document.T @ error,
                "base": error.sum()}

    def scores(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """One score per document, from 0 to 1."""
        return self._forward(features, firsts)[-1]


def train_quality(documents: DataFrame, labels: DataFrame) -> PassageAttention | float:
    """Learn ``labels.quality`` from texts.

    Uses at most TRAINING_DOCUMENTS labels, those with the smallest hashes of
    their doc_id, and of their documents those of at most TRAINING_CHARS
    characters. Where either label is missing there is nothing to learn: returns
    the share of label 1 among them instead, or 0.5 without labels.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, firsts = passage_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array([features[a:b].tobytes() for a, b in zip(firsts, firsts[1:])])],
                ["quality", "features"])

    known = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS))
    sample = documents.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(
        F.broadcast(known), "doc_id").select("quality", "text")
    rows = sample.mapInArrow(describe, "quality int, features binary").toPandas()
    rows = rows.sort_values(["features", "quality"])  # the same model whatever order the tasks end in
    quality = rows["quality"].to_numpy()
    if len(set(quality)) < 2:
        return float(quality.mean()) if len(quality) else 0.5
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["features"]]
    return PassageAttention(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), quality)


def score_quality(documents: DataFrame, model: PassageAttention | float) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row of ``documents``, from its whole text only.

    A null text is scored like an empty one. A column that is already called
    ``score`` is replaced; the others are kept.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(texts), model))
        parts = [model.scores(*passage_features(part)) for _, part in slices(texts)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return documents.withColumn("score", score("text"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its doc_id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict (1 from a score of 0.3) of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality(documents, labels.where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``, with a model learnt from ``labels``."""
    scored = score_quality(documents.withColumn("_row", F.struct(*documents.columns)), train_quality(documents, labels))
    return scored.where(F.col("score") >= least).select("_row.*")
