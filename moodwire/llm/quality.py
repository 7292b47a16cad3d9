"""A quality classifier that lets similar labelled documents vote.

A document's terms are the runs of characters of its whole text, hashed, which
hold its words and how they follow each other in any language. The shapes of the
text are added with less weight: runs of three character kinds, and how well the
text compresses, which tells repetition. Labelled documents are placed in the
latent space of those terms, and every document takes the labels of its nearest
neighbours there, weighted by cosine similarity.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.sources.tables import read_table

# Kinds: 0 small letters and all bytes outside ASCII, then capitals, digits, blanks, line ends, and groups of marks.
_KINDS = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "#$%", "&*|", "\"'()-_/@", "<>[]{}=+\\^~`"]
KINDS = len(_KINDS)
_KIND_OF = bytes(next((k for k, chars in enumerate(_KINDS) if k and chr(b) in chars), 0) for b in range(256))
#: Terms for the compressed share of a text in steps of 1/20, one set for short and one for long texts.
STEPS = 21
SHAPES = KINDS ** 3 + 2 * STEPS
#: Bytes in a run of characters, and the number of terms that runs are hashed to.
RUN, HASH_BITS = 5, 12
TERMS = SHAPES + (1 << HASH_BITS)
SHAPE_WEIGHT = 0.75
#: Letters and digits in lower case; all ASCII marks and blanks are one blank.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Runs hashed at a time, to bound memory on very long texts.
HASH_CHUNK = 1 << 20


def hashed_runs(data: bytes) -> np.ndarray:
    """How often each hashed run of `RUN` bytes occurs in a text; words are one blank apart."""
    plain = np.frombuffer(b" " + b" ".join(data.translate(_PLAIN).split()) + b" ", np.uint8)
    counts = np.zeros(1 << HASH_BITS, np.int64)
    for at in range(0, len(plain) - RUN + 1, HASH_CHUNK):
        part = plain[at:at + HASH_CHUNK + RUN - 1].astype(np.uint64)
        runs = np.zeros(len(part) - RUN + 1, np.uint64)
        for k in range(RUN):
            runs = runs << np.uint64(8) | part[k:k + len(runs)]
        runs = runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)
        counts += np.bincount(runs.astype(np.int64), minlength=len(counts))
    return counts


def terms(text: str | None) -> np.ndarray:
    """Weights of a whole text's terms; null counts as empty."""
    data = (text or "").encode()
    kinds = np.frombuffer(data.translate(_KIND_OF), np.uint8).astype(np.int16)
    out = np.zeros(TERMS, np.float32)
    if len(kinds) > 2:
        runs = kinds[:-2] * KINDS ** 2 + kinds[1:-1] * KINDS + kinds[2:]
        out[:KINDS ** 3] = SHAPE_WEIGHT * np.sqrt(np.bincount(runs, minlength=KINDS ** 3) / len(runs))
    share = min(1.0, len(zlib.compress(data, 1)) / len(data)) if data else 1.0
    out[KINDS ** 3 + STEPS * (len(data) >= 1000) + round(share * (STEPS - 1))] = SHAPE_WEIGHT / 2
    found = hashed_runs(data)
    out[SHAPES:] = np.sqrt(found / max(1, found.sum()))
    return out


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def main_directions(rows: np.ndarray, dimensions: int, rounds: int = 8) -> np.ndarray:
    """The leading right singular vectors of `rows`, by subspace iteration."""
    found = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 16), np.float32)
    for _ in range(rounds):
        found = np.linalg.qr(rows.T @ (rows @ found))[0]
    return found @ np.linalg.svd(rows @ found, full_matrices=False)[2][:dimensions].T


class NeighbourVote:
    """Labelled documents in latent space."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15):
        self.neighbours = min(neighbours, len(rows))
        self.weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
        directions = main_directions(rows * self.weights, dimensions)
        self.directions = (self.weights[:, None] * directions).astype(np.float32)
        self.known, self.labels = self.place(rows), labels.astype(np.float32)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors of term weights in latent space."""
        found = rows @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest neighbours, by similarity."""
        near = self.place(rows) @ self.known.T
        best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, :self.neighbours]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6)
        return np.clip((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4000) -> NeighbourVote | None:
    """Place at most `sample` labelled documents, picked by a hash of their
    ids, outside the held-out fold. None if there are no labels."""
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(sample))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "terms": [terms(t).astype(np.float16).tobytes() for t in batch["text"]]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            found = pa.Table.from_batches(held).sort_by("doc_id")  # the same model from any order of rows
            rows = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float16).reshape(len(found), -1).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(NeighbourVote(rows, found["label"].to_numpy()))]})

    # At most `sample` ids are broadcast, and one row for each meets in one task. Only the small model comes back.
    model = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")
             .mapInPandas(weigh, "doc_id long, label int, terms binary")
             .groupBy("doc_id").agg(F.min(F.struct("label", "terms")).alias("first")).select("doc_id", "first.*")
             .coalesce(1).mapInArrow(fit, "model binary").first())
    return pickle.loads(model[0]) if model else None


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 4000,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, and the columns
    of `docs` that `carry` names.

    Only the text is scored. Without any label every score is 1."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, sample=sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column("text").to_pylist()
                found = model.value.scores(np.stack([terms(t) for t in texts])) if model.value else np.ones(len(texts))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64()), *map(part.column, carry)],
                                                 ["doc_id", "score", *carry])

    schema = docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"), *carry).schema
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry).mapInArrow(score, schema)
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), *carry)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from `labels.quality`."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
