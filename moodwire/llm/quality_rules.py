"""Quality rules over document statistics: fixed limits, then boosted trees.

The fixed limits reject texts that are too short or repeat themselves. What passes
is judged by gradient-boosted trees over the same kind of statistics, learnt from a
bounded sample of labelled documents. Where the direction of a statistic is known
beforehand, the trees must keep to it: more symbols, more repeated lines or more
repeated words never raise a score, whatever the sample says.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.shared import merged
from moodwire.llm.words import find_words, renumbered, text_bytes
from moodwire.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: Bytes of text that a task works on at a time; a longer text is worked on alone.
CHUNK = 4 << 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and those of which more is never better.
FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words", "capitals", "digits",
            "marks", "shouts", "beyond_ascii", "line_length", "bare_marks", "top_word")
FALLING = ("symbols", "repeated_lines", "repeated_words", "shouts", "bare_marks")

# Kinds of bytes: 0 later bytes of a character, 1 white space, 2 other letters, then those below.
_KINDS = (SYMBOLS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:\"'()-_/@[]{}=+\\^~`", bytes(range(0xC0, 0x100)))
_KIND = np.full(256, 2, np.uint8)
_KIND[0x80:0xC0] = 0
_KIND[list(b" \t\n\x0b\x0c\r")] = 1
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = 3 + _k
_N = 3 + len(_KINDS)


def _kinds_per_text(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each kind each text has."""
    out = np.zeros((len(ends) - 1) * _N, np.int64)
    text = np.repeat(np.arange(len(ends) - 1, dtype=np.int64) * _N, np.diff(ends))
    for at in range(0, len(data), CHUNK):
        out += np.bincount(text[at:at + CHUNK] + _KIND[data[at:at + CHUNK]], minlength=len(out))
    return out.reshape(-1, _N)


def _holds(words: pa.Array, kinds: Sequence[int]) -> np.ndarray:
    """Whether each string has a byte of these kinds; no string is empty."""
    data, ends = text_bytes(words)
    return np.logical_or.reduceat(np.isin(_KIND[data], kinds), ends[:-1]) if len(words) else np.zeros(0, bool)


def _joined(a: np.ndarray, b: np.ndarray, n_b: int) -> np.ndarray:
    """One number for each pair of numbers."""
    if len(a) and (int(a.max()) + 1) * n_b >= 1 << 62:
        a = renumbered(a)[0]
    return a * n_b + b


def _repeated_words(ids: np.ndarray, doc: np.ndarray, n_known: int, n_docs: int) -> np.ndarray:
    """Words per text that lie in a run of three words found twice or more in it."""
    inside = np.zeros(len(ids), bool)
    if len(ids) > 2:
        first = doc.astype(np.int64) * n_known + ids
        pairs, _, often = renumbered(_joined(first[:-1], ids[1:], n_known))
        twice = often[pairs] > 1
        at = np.flatnonzero(twice[:-1] & twice[1:] & (doc[:-2] == doc[2:]))
        runs, _, often = renumbered(_joined(pairs[at], ids[at + 2], n_known))
        at = at[often[runs] > 1]
        inside[np.concatenate([at, at + 1, at + 2])] = True
    return np.bincount(doc[inside], minlength=n_docs)


def statistics(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The counts `COUNTS` and the shares `FEATURES` of each whole text, a row each."""
    data, ends = text_bytes(texts)
    n = len(ends) - 1
    kinds = _kinds_per_text(data, ends)
    words, lines = find_words(data, ends), find_words(data, ends, b"\n")
    n_words = np.bincount(words.doc, minlength=n)

    filled = _holds(lines.known, [k for k in range(_N) if k != 1])[lines.ids]
    of_line = lines.doc[filled].astype(np.int64)
    _, at, often = renumbered(of_line * max(1, len(lines.known)) + lines.ids[filled])
    dup_lines = np.bincount(of_line[at], weights=often - 1, minlength=n)

    repeated = _repeated_words(words.ids, words.doc, len(words.known), n)
    of_word = words.doc.astype(np.int64)
    _, at, often = renumbered(of_word * max(1, len(words.known)) + words.ids)
    top = np.zeros(n)
    np.maximum.at(top, of_word[at], often)
    bare = ~_holds(words.known, (0, 2, 4, 5, 8))[words.ids]

    chars = kinds[:, 2:].sum(axis=1)
    counts = np.stack([n_words, chars, kinds[:, 3], dup_lines, repeated], axis=1).astype(np.int64)
    per_word, per_char = 1 / np.maximum(n_words, 1), 1 / np.maximum(chars, 1)
    n_lines = np.bincount(of_line.astype(np.int64), minlength=n)
    shares = np.stack([np.log1p(n_words), chars * per_word, kinds[:, 3] * per_word, dup_lines / np.maximum(n_lines, 1),
                       repeated * per_word, np.bincount(of_word[at], minlength=n) * per_word, kinds[:, 4] * per_char,
                       kinds[:, 5] * per_char, kinds[:, 7] * per_word, kinds[:, 6] * per_word, kinds[:, 8] * per_char,
                       np.log1p(n_words / np.maximum(n_lines, 1)), np.bincount(words.doc[bare], minlength=n) * per_word,
                       top * per_word], axis=1)
    return counts, shares.astype(np.float32)


class BoostedTrees:
    """Gradient-boosted trees of one depth, for the chance of label 1.

    All trees lie in three arrays: row t, place i holds the feature and the limit of
    node i of tree t, whose children are 2 * i + 1 and 2 * i + 2, and the leaves'
    values follow in `leaves`. So all rows go down all trees at once."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, falling: Sequence[int] = (), trees: int = 80, depth: int = 3,
                 rate: float = 0.15, bins: int = 48, smooth: float = 5.0):
        self.depth = depth
        self.features = np.zeros((trees, 2 ** depth - 1), np.int64)
        self.limits = np.full((trees, 2 ** depth - 1), np.inf, np.float32)
        self.leaves = np.zeros((trees, 2 ** depth), np.float64)
        good = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(good / (1 - good)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
        limits = np.stack([np.pad(e, (0, bins - len(e)), constant_values=np.inf) for e in edges])
        falls = np.isin(np.arange(rows.shape[1]), falling)
        score = np.full(len(rows), self.start)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-score))
            at = self._grow(tree, binned, limits, falls, chance - labels, chance * (1 - chance), bins, smooth)
            self.leaves[tree] *= rate
            score += self.leaves[tree][at]

    def _grow(self, tree: int, binned: np.ndarray, limits: np.ndarray, falls: np.ndarray, slope: np.ndarray,
              curve: np.ndarray, bins: int, smooth: float) -> np.ndarray:
        """Grow one tree level by level; returns the leaf of each row."""
        width = binned.shape[1]
        node = np.zeros(len(binned), np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])  # a node's value must stay between these

        def value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
            shape = (-1,) + (1,) * (g.ndim - 1)
            return np.clip(-g / (h + smooth), low.reshape(shape), high.reshape(shape))

        def gained(g: np.ndarray, h: np.ndarray, v: np.ndarray) -> np.ndarray:
            return -(2 * g * v + (h + smooth) * v * v)

        for level in range(self.depth):
            n = 2 ** level
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(w, width), n * width * bins).reshape(n, width, bins) for w in (slope, curve))
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            right_g, right_h = left_g[:, :, -1:] - left_g, left_h[:, :, -1:] - left_h
            left, right = value(left_g, left_h), value(right_g, right_h)
            gain = gained(left_g, left_h, left) + gained(right_g, right_h, right)
            gain[(falls[:, None] & (left < right)) | ~np.isfinite(limits) | (np.minimum(left_h, right_h) < 1e-3)] = -np.inf
            best = gain.reshape(n, -1).argmax(axis=1)
            feature, cut = best // bins, best % bins
            each = np.arange(n)
            whole_g, whole_h = left_g[each, 0, -1], left_h[each, 0, -1]
            whole = value(whole_g, whole_h)
            useful = gain[each, feature, cut] > gained(whole_g, whole_h, whole) + 1e-9
            inner = slice(n - 1, 2 * n - 1)
            self.features[tree, inner] = feature
            self.limits[tree, inner] = np.where(useful, limits[feature, cut], np.inf)
            middle = (left[each, feature, cut] + right[each, feature, cut]) / 2
            bound = useful & falls[feature]
            low, high = (np.stack([np.where(bound, middle, low), low], axis=1).ravel(),
                         np.stack([high, np.where(bound, middle, high)], axis=1).ravel())
            node = 2 * node + (useful[node] & (binned[np.arange(len(node)), feature[node]] > cut[node]))
        self.leaves[tree] = value(np.bincount(node, slope, 2 ** self.depth), np.bincount(node, curve, 2 ** self.depth))
        return node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            seen = np.take_along_axis(rows, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (seen > self.limits[trees, node])
        return 1 / (1 + np.exp(-(self.start + self.leaves[trees, node - 2 ** self.depth + 1].sum(axis=1))))


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> BoostedTrees | None:
    """Trees over the statistics of at most `sample` labelled documents, picked by a
    hash of their ids. None unless both labels occur."""
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged(batches, CHUNK):
            rows = pa.array([row.tobytes() for row in statistics(table["text"])[1]], pa.binary())
            yield from table.drop_columns("text").append_column("row", rows).to_batches()

    # One row for each picked id, also if it is repeated.
    found = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
             .select("doc_id", "label", "text").mapInArrow(weigh, "doc_id long, label int, row binary")
             .groupBy("doc_id").agg(F.min(F.struct("row", "label")).alias("r")).select("doc_id", "r.*").toPandas())
    if found["label"].nunique() < 2:
        return None
    found = found.sort_values("doc_id")  # the same trees from any order of rows
    rows = np.frombuffer(b"".join(map(bytes, found["row"])), np.float32).reshape(len(found), -1)
    return BoostedTrees(rows, found["label"].to_numpy(), [FEATURES.index(f) for f in FALLING])


def judge_quality(docs: DataFrame, labels: DataFrame, least_words: int = 50, repeated_percent: int = 50,
                  threshold: float = 0.5, sample: int = 20_000) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    a run of three that the text holds twice or more), base_failed, score and kept.

    base_failed: fewer than `least_words`, or more than `repeated_percent` of the
    words repeated. Others are kept if the trees give them `threshold` or more.
    A null text has no words. Without labels of both kinds every score is 1."""
    model = docs.sparkSession.sparkContext.broadcast(learn_rules(docs, labels, sample=sample))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged(batches, CHUNK):
            counts, shares = statistics(table["text"])
            scores = np.concatenate([model.value.scores(shares[at:at + 4096]) for at in range(0, len(shares), 4096)]
                                    ) if model.value else np.ones(len(shares))
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), *map(pa.array, counts.T.copy()), pa.array(scores)],
                                             ["doc_id", *COUNTS, "score"])

    judged = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, score double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics and the verdict on every document, learnt from `labels.quality`."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
