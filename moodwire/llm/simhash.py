"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other agree in whole bands, so only
fingerprints that share bands are compared. The comparison is bit-sliced: bit
i of 64 fingerprints lies in one machine word, and distances are counted for 64
pairs at a time with carry-save adders, until all pairs of a word are too far
apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.shared import merged, stored
from moodwire.operators.graph import connected_components
from moodwire.sources.tables import read_table

#: Hashes whose bits are counted at a time, to bound memory on very long texts.
HASH_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over all runs of `shingle` words, repeats
    included: a bit is 1 if more than half of the runs' hashes have it. A
    shorter text is one run; a text without words has fingerprint 0."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    runs = max(1, len(words) - shingle + 1)
    begins = np.concatenate(([0], ends[:runs - 1] + 1)).tolist()
    ends = ends[-runs:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, runs, HASH_CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins[at:at + HASH_CHUNK], ends[at:at + HASH_CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > runs, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint of every text as a signed 64-bit
    integer. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, with a spare word at the end."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    wide = np.zeros((*packed.shape[:-1], (packed.shape[-1] // 8 + 2) * 8), np.uint8)
    wide[..., :packed.shape[-1]] = packed
    return wide.view("<u8")


def _close_at(planes: np.ndarray, lag: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Of the positions set in `wanted`, those whose fingerprint differs from
    the one `lag` places on in at most `radius` bits."""
    alive = _words(wanted)
    at = np.flatnonzero(alive)
    alive = alive[at]
    skip, shift = divmod(lag, 64)
    far = np.zeros_like(alive)
    counts = [np.zeros_like(alive) for _ in range(radius.bit_length())]
    for b, plane in enumerate(planes):
        there = plane[at + skip]
        if shift:
            there = there >> np.uint64(shift) | plane[at + skip + 1] << np.uint64(64 - shift)
        carry = plane[at] ^ there
        for k, count in enumerate(counts):
            counts[k], carry = count ^ carry, count & carry
        far |= carry
        if b % 8 == 7:
            open_ = (alive & ~far) != 0
            if not open_.any():
                return np.zeros(0, np.int64)
            if not open_.all():
                at, alive, far, counts = at[open_], alive[open_], far[open_], [c[open_] for c in counts]
    # The counters hold up to 2**k - 1; keep those up to the radius.
    lanes = lambda words: np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    count = sum((lanes(c).astype(np.int64) << k for k, c in enumerate(counts)), np.zeros((len(at), 64), np.int64))
    row, lane = np.nonzero(lanes(alive & ~far).astype(bool) & (count <= radius))
    return at[row] * 64 + lane


def near_links(groups: np.ndarray, prints: np.ndarray, radius: int = 3) -> list[tuple[int, int]]:
    """Positions to link so that, in each group, fingerprints that differ in
    at most `radius` bits are connected, directly or through others. `groups`
    is sorted. A position that is already connected gets no further link."""
    n = len(prints)
    bits = np.unpackbits(np.ascontiguousarray(prints, "<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = _words(np.ascontiguousarray(bits.T))
    planes = np.concatenate((planes, np.zeros((64, n // 64 + 2), np.uint64)), axis=1)
    top, links = np.arange(n), []
    for lag in range(1, n):
        same = groups[lag:] == groups[:-lag]
        if not same.any():
            break
        apart = same & (top[lag:] != top[:-lag])
        if not apart.any():
            continue
        for i in _close_at(planes, lag, apart, radius).tolist():
            a, b = i, i + lag
            while top[a] != a:
                a = top[a]
            while top[b] != b:
                b = top[b]
            if a != b:
                top[max(a, b)] = min(a, b)
                links.append((i, i + lag))
        while (up := top[top]).tobytes() != top.tobytes():
            top = up
    return links


def near_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, block: int = 4096) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id.

    Documents are linked if their fingerprints differ in at most `radius`
    bits; component_id is the smallest doc_id reachable over links. Equal
    fingerprints are compared once. The 64 bits are cut into `radius` + 2
    bands; two close fingerprints agree in at least two of them, so each pair
    of bands is a search key. Fingerprints with one key are compared `block`
    against `block`, so a frequent key is shared out over many tasks."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    band = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(k), band[i], band[j]) for k, (i, j) in enumerate(combinations(range(bands), 2))]
    keyed = distinct.where("first_id is not null").select("*", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"), F.col("other")
    paired = (keyed.join(shared, "key")
              .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .where("blocks = 1 or own <> other")
              .select("key", F.least("own", other).alias("a"), F.greatest("own", other).alias("b"), "fingerprint", "first_id")
              .repartition("key", "a", "b").sortWithinPartitions("key", "a", "b", "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for table in _with_end(merged(batches, 4 << 20)):
            if table is not None:
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not rest.num_rows:
                continue
            key, a, b = (rest.column(c).to_numpy() for c in ("key", "a", "b"))
            starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
            upto = rest.num_rows if table is None else int(starts[-1])  # the last group may go on
            groups = np.searchsorted(starts, np.arange(upto), side="right")
            ids = rest.column("first_id").to_numpy()
            found = near_links(groups, rest.column("fingerprint").to_numpy()[:upto].view(np.uint64), radius) if upto else []
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])
            rest = rest.slice(upto)

    links = paired.mapInArrow(link, "a long, b long").distinct()
    components = connected_components(links, "a", "b")
    joined = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(joined, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_end(tables: Iterator[pa.Table]) -> Iterator[pa.Table | None]:
    yield from tables
    yield None


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose fingerprints over runs of three words differ in at most three bits."""
    groups = near_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
