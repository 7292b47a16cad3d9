"""Compact token files: ids in a length-limited canonical Huffman code.

A token folder holds two tables. `lengths` has the code length of every id,
which is all that a canonical code needs. `documents` has one row per document in
ascending doc_id order: its number of ids, its bits, and the bit offsets at which
blocks of ids begin. Blocks decode independently, so many are read in lockstep
by table lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.llm.shared import merged
from moodwire.llm.tokens import ID_TYPE, encoder, tokenizer_file
from moodwire.sources.tables import read_table, work_dir

#: Longest code in bits. A lookup table has two to this power entries.
LONGEST = 20
#: Ids from one bit offset to the next.
BLOCK = 256

STORED = "doc_id long, n_tokens long, offsets array<long>, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code lengths of at most `longest` bits with the fewest bits overall, for
    positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit into codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = level = counts[order].astype(np.int64)
    packaged = []
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((leaves, pairs))
        rank = np.argsort(both, kind="stable")
        packaged.append(rank >= n)
        level = both[rank]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_pair in reversed(packaged):
        pairs = int(is_pair[:take].sum())
        lengths[:take - pairs] += 1
        take = 2 * pairs
    lengths[:take] += 1
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """A canonical code: shorter codes first, equal lengths by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        span = 1 << (LONGEST - lengths)
        top = int(ids.max(initial=0)) + 1
        self.codes, self.lengths = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.codes[ids], self.lengths[ids] = (np.cumsum(span) - span) >> (LONGEST - lengths), lengths
        self._symbols, self._span, self._table = ids << 8 | lengths, span, None

    @property
    def table(self) -> np.ndarray:
        """For every string of LONGEST bits, the id it begins with and its length."""
        if self._table is None:
            self._table = np.zeros(1 << LONGEST, np.int64)
            found = np.repeat(self._symbols, self._span)
            self._table[:len(found)] = found
        return self._table

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits of consecutive documents that end at `ends`, each from a full
        byte on: the bytes, each document's first byte, and each id's bit offset."""
        size = self.lengths[ids]
        upto = np.concatenate(([0], np.cumsum(size)))
        begins = np.concatenate(([0], ends[:-1]))
        lengths = (upto[ends] - upto[begins] + 7) // 8
        first = np.concatenate(([0], np.cumsum(lengths)))
        shift = np.repeat(first[:-1] * 8 - upto[begins], ends - begins)
        at = upto[:-1] + shift
        # Add each code into its 64-bit word; what crosses the word's end goes into the next one.
        word, room, code = at >> 6, 64 - (at & 63) - size, self.codes[ids]
        over = room < 0
        value = np.where(over, code >> np.maximum(-room, 0).astype(np.uint64), code << np.maximum(room, 0).astype(np.uint64))
        out = np.zeros(int(first[-1]) // 8 + 2, np.uint64)
        if len(ids):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            out[word[starts]] = np.add.reduceat(value, starts)
            out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").view(np.uint8), first, at

    def decode(self, data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks that begin at bits `at`, in order. All blocks
        advance together, one id at a time."""
        out = np.zeros(int(counts.sum()), ID_TYPE)
        place = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")  # those that end first come last
        at, place, left = at[order].copy(), place[order], counts[order]
        wide = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.int64)
        wide = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
        for step in range(int(counts.max(initial=0))):
            live = int(np.searchsorted(-left, -step, side="left"))
            now = at[:live]
            found = self.table[wide[now >> 3] >> (32 - LONGEST - (now & 7)) & ((1 << LONGEST) - 1)]
            out[place[:live] + step] = found >> 8
            now += found & 255
        return out


@lru_cache(maxsize=2)
def _code(ids: bytes, lengths: bytes) -> Code:
    """One code per worker and folder."""
    return Code(np.frombuffer(ids, np.int32), np.frombuffer(lengths, np.int8))


def _read_code(lengths: DataFrame) -> tuple[bytes, bytes]:
    """The code as two short byte strings; a vocabulary bounds their size."""
    found = lengths.orderBy("id").toPandas()
    return found["id"].to_numpy(np.int32).tobytes(), found["length"].to_numpy(np.int8).tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenise whole texts (null: empty), put `end_id` after each, and write a
    token folder at `path`, which must not exist.

    Texts are tokenised once, into a table next to the result. The ids are
    counted over all of it before any is coded."""
    spark, plain = docs.sparkSession, f"{path}/plain"
    end = np.array([end_id], ID_TYPE).tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in merged(batches, 8 << 20):
            ids = [np.frombuffer(x + end, ID_TYPE) for x in encode(batch.column("text").to_pylist())]
            # Two bytes hold most vocabularies' ids; a leading byte tells the width.
            packed = [b"\2" + x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"\4" + x.tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").combine_chunks(), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenise, "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(plain))
    tokens = spark.read.schema("doc_id long, ids binary").parquet(plain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in merged(batches):
            found = np.bincount(np.concatenate([_plain(x) for x in batch.column("ids").to_pylist()]))
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(total[ids])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    lengths = code_lengths(counts["n"].to_numpy())
    rows = [(int(i), int(n)) for i, n in zip(counts["id"], lengths)]
    spark.createDataFrame(rows, "id int, length int").coalesce(1).write.parquet(f"{path}/lengths")
    code = _read_code(spark.read.schema("id int, length int").parquet(f"{path}/lengths"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged(batches):
            ids = [_plain(x) for x in table.column("ids").to_pylist()]
            ends = np.cumsum([len(x) for x in ids])
            data, first, at = _code(*code).encode(np.concatenate(ids), ends)
            data, begins = data.tobytes(), [0, *ends[:-1].tolist()]
            offsets = [at[a:b:BLOCK] - 8 * f for a, b, f in zip(begins, ends.tolist(), first.tolist())]
            bits = [data[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [table.column("doc_id").combine_chunks(), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(offsets, pa.list_(pa.int64())), pa.array(bits, pa.binary())], ["doc_id", "n_tokens", "offsets", "bits"])

    # Dealing by range reads its input twice, so the coding is stored before.
    tokens.mapInArrow(compress, STORED).write.parquet(f"{path}/coded")
    (spark.read.schema(STORED).parquet(f"{path}/coded").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/documents"))


def _plain(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if packed[0] == 2 else ID_TYPE, offset=1).astype(np.int64)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of a token folder. `start` is
    the number of ids before the document; `ids` is left out on request."""
    code = _read_code(spark.read.schema("id int, length int").parquet(f"{path}/lengths"))
    rows = spark.read.schema(f"{STORED}, part int").parquet(f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged(batches):
            bits, total = table.column("bits").to_pylist(), table.column("n_tokens").to_numpy()
            first = np.cumsum([0, *map(len, bits)])
            blocks = -(-total // BLOCK)
            at = np.concatenate(table.column("offsets").to_pylist() or [[]]).astype(np.int64) + np.repeat(first[:-1] * 8, blocks)
            counts = np.full(len(at), BLOCK)
            counts[np.cumsum(blocks) - 1] = total - (blocks - 1) * BLOCK
            ids = _code(*code).decode(np.frombuffer(b"".join(bits), np.uint8), at, counts)
            ends = np.cumsum(total).tolist()
            each = [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays(
                [table.column(c).combine_chunks() for c in ("part", "doc_id", "n_tokens")]
                + [pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64())]
                + ([pa.array(each, pa.list_(pa.int64()))] if keep_ids else []),
                ["part", "doc_id", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids)

    # Documents before this one: whole parts first, then those of the same part.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    found = rows.mapInArrow(decode, "part int, doc_id long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids)
    inside = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return found.join(parts, "part").withColumn("start", F.col("_before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).select(
        "doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * keep_ids)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from token files written for it."""
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return read_token_files(spark, path, keep_ids=False)
