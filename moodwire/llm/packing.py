"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut; everything else stays whole. Pieces
are dealt at random into groups of bounded size, and each group packs its own
by best-fit decreasing. A lower bound from dual feasible functions shows which
groups cannot do with fewer sequences. The others release the documents of
their unfilled sequences, which are dealt anew and packed again, as long as
that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.shared import merged, stored
from moodwire.llm.tokens import ID_TYPE, encoder, tokenizer_file
from moodwire.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", uid long, sequence_id long, offset long, loose boolean"


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                    order: str | None = None) -> DataFrame:
    """One row per piece: its document, number, first id, length and checksum,
    and as `position` the column of `docs` that `order` names.

    Every text is followed by `end_id`; a null text is empty. A document of
    more than `capacity` ids becomes pieces of that length, except that the
    first may be shorter."""
    end = np.array([end_id], ID_TYPE).tobytes()
    width = 6 if order else 5

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            places = batch.column("position").to_pylist() if order else [None] * batch.num_rows
            for doc_id, place, ids in zip(batch.column("doc_id").to_pylist(), places, encode(batch.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]), place)[:width] for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "position"][:width]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            columns = list(zip(*rows)) or [[]] * width
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    place = [F.col(order).cast("double").alias("position")] if order else []
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *place).mapInArrow(
        cut, PIECES + ", position double" * len(place))


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """No packing needs fewer bins than this.

    A dual feasible function changes sizes so that whatever fits into one bin
    still does; the changed sizes' sum is then a bound. Two families are
    tried: one drops small items and rounds up those that nothing else fits
    beside, the other rounds to multiples of 1/k."""
    if not len(lengths):
        return 0
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    items, total = np.cumsum(count), np.cumsum(count * size)
    low = np.arange(1, capacity // 2 + 1)
    most = -(-((items[-1] - items[capacity - low]) * capacity + total[capacity - low] - total[low - 1]) // capacity)
    best = max(-(-int(total[-1]) // capacity), int(most.max(initial=0)))
    for k in range(1, 33):
        part = (k + 1) * size
        rounded = np.where(part % capacity == 0, size * k, part // capacity * capacity)
        best = max(best, -(-int((count * rounded).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the place of each item, and each bin's load."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, loads = 0, []  # bit r of rooms: some bin has room for r more
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = sizes[i]
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(loads)
            loads.append(0)
        bins[i], places[i] = b, loads[b]
        loads[b] += n
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins, places, np.array(loads, np.int64)


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 16_384) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces of at most `capacity` ids.

    `group_size` bounds the pieces that one task packs at a time. Repeated
    rows are pieces of their own."""

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("uid", ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, places, loads = best_fit(lengths, capacity)
        first = np.zeros(len(loads), np.int64)
        first[bins[places == 0]] = rows["uid"].to_numpy()[places == 0]
        gap = len(loads) > least_bins(lengths, capacity)
        return rows.assign(sequence_id=first[bins], offset=places, loose=gap & (loads[bins] < capacity))[
            [c.split()[0] for c in PLACED.split(", ")]]

    # The numbers have to stay as they are when rows are read again, so they are stored.
    numbered = stored(pieces.withColumn("uid", F.monotonically_increasing_id()), "pieces")
    alone = F.col("length") >= capacity
    done = [numbered.where(alone).withColumns(
        {"sequence_id": F.col("uid"), "offset": F.lit(0).cast("long"), "loose": F.lit(False)})]
    todo, held, deal = numbered.where(~alone), None, 0
    waiting, bins_before = todo.count(), None
    while waiting:
        groups = -(-waiting // group_size)
        placed = stored(todo.withColumn("_group", F.pmod(F.xxhash64("uid", F.lit(deal)), F.lit(groups)))
                        .groupBy("_group").applyInPandas(pack_group, PLACED), "packed")
        bins, loose, loose_bins = placed.agg(
            F.count_if(F.col("offset") == 0), F.count_if("loose"), F.count_if(F.col("loose") & (F.col("offset") == 0))).first()
        if bins_before is not None and bins >= bins_before:
            break  # dealing anew saved nothing: what was held stands
        if held is not None:
            done.append(held.where("not loose"))
        held, todo = placed, placed.where("loose").drop("sequence_id", "offset", "loose")
        waiting, bins_before, deal = loose if groups > 1 else 0, loose_bins, deal + 1
    if held is not None:
        done.append(held)
    return reduce(DataFrame.unionByName, done).drop("uid", "loose")


def best_fit_in_order(lengths: np.ndarray, capacity: int, range_size: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place of each item; bins hold items that are near each
    other and are numbered by where these stand on average.

    Ranges of about `range_size` items are packed apart. While they need over
    `slack` more bins than the lower bound of all items, neighbours whose common bound
    shows a gap exchange items and are packed again; then so are pairs of
    pairs, and so on."""
    cuts = np.linspace(0, len(lengths), max(1, round(len(lengths) / range_size)) + 1).astype(int).tolist()
    packed = [[(a, b, *best_fit(lengths[a:b], capacity))] for a, b in zip(cuts, cuts[1:])]

    def used(parts: list[tuple]) -> int:
        return sum(len(loads) for *_, loads in parts)

    enough = least_bins(lengths, capacity) * (1 + slack)
    while len(packed) > 1 and sum(map(used, packed)) > enough:
        wider = []
        for left, right in zip(packed[::2], packed[1::2]):
            parts, a, b = left + right, left[0][0], right[-1][1]
            if used(parts) > least_bins(lengths[a:b], capacity):
                together = best_fit(lengths[a:b], capacity)
                parts = [(a, b, *together)] if len(together[2]) < used(parts) else parts
            wider.append(parts)
        packed = wider + packed[len(packed) // 2 * 2:]
    bins, places, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for a, b, part_bins, part_places, loads in (part for parts in packed for part in parts):
        bins[a:b], places[a:b] = part_bins + first, part_places
        first += len(loads)
    middle = np.bincount(bins, np.arange(len(bins))) / np.bincount(bins)
    rank = np.empty(first, np.int64)
    rank[np.argsort(middle, kind="stable")] = np.arange(first)
    return rank[bins], places


def pack_in_order(pieces: DataFrame, capacity: int = 2048, range_size: int = 512, block_bytes: int = 1 << 20, slack: float = 0.005) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with a `position`, in its order.

    Pieces that follow each other are packed together, in ranges of about
    `range_size` pieces or in wider ones where those leave gaps. Blocks of `block_bytes`,
    some 16,000 pieces, bound how far pieces move and what a task holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for block in merged(batches, block_bytes):
            bins, places = best_fit_in_order(block.column("length").to_numpy(), capacity, range_size, slack)
            yield from (block.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(places))
                        .combine_chunks().to_batches())
            first += int(bins.max()) + 1

    # The numbers settle ties, so they have to stay as they are when rows are read again.
    numbered = stored(pieces.withColumn("uid", F.monotonically_increasing_id()), "pieces")
    # Every partition ends in a block of its own, so there are no more partitions than blocks need.
    partitions = -(-numbered.count() // 65_536) or 1
    return (numbered.repartitionByRange(partitions, "position", "uid").sortWithinPartitions("position", "uid").drop("uid")
            .mapInArrow(run, PIECES + ", position double, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, order: str | None = None) -> DataFrame:
    """Tokenise `docs` (doc_id, text; other columns are ignored) and pack them.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset. Pieces of one sequence follow each other without gaps. If
    `order` names a column, sequences are numbered in its order, and pieces
    have it as `position`."""
    pieces = cut_into_pieces(docs, tokenizer or tokenizer_file(), capacity, order=order)
    return pack_in_order(pieces, capacity) if order else pack(pieces, capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
