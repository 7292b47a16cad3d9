"""Frequent phrases whose words belong together, by language.

Almost all runs of words in a corpus are rare, and counting each would need
memory for all of them. So the first passes only find out which ones can be
frequent. Runs are hashed, and hashes are dealt to partitions by their first bits.
Each partition keeps a Misra-Gries summary: with room for more counters than its
mass divided by the threshold, it can't lose a run that reaches the threshold.
Summaries of batches merge into one, so that no task holds more than its counters.
What survives is noted in one bit per hash, in a bit set of bounded size that every
task can hold. The last pass counts the survivors exactly, by their words.

Runs of three and more words are only looked at where the pairs in them survived.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.llm.shared import merged, stored
from moodwire.llm.words import Words, find_words, renumbered, text_bytes
from moodwire.sources.tables import read_table

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Bytes of text that a task works on at a time.
CHUNK = 8 << 20
#: Bytes of text whose phrases share a hash partition, and the fewest partitions (as powers of two).
PARTITION_BYTES, LEAST_PARTITIONS = 30, 6

#: Counters that a summary gathers before it merges them.
MERGED_AT_ONCE = 1 << 20

_BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1 << 63, size=4096, dtype=np.uint64) | np.uint64(1)


def _spread(x: np.ndarray) -> np.ndarray:
    """Mixes 64-bit numbers so that their first bits depend on all others."""
    x = x * _A
    x ^= x >> np.uint64(32)
    return x * _B


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    data, ends = text_bytes(words)
    place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _PLACE[place & 4095], out=sums[1:])
    return _spread(sums[ends[1:]] - sums[ends[:-1]])


class Survivors:
    """A bit for each possible start of a hash: set if a phrase with it may be frequent."""

    def __init__(self, bits: int, longest: int, parts: Iterable[tuple[int, bytes]] = ()):
        self.bits, self.longest = bits, longest
        self.flags = np.zeros((1 << bits) // 8, np.uint8)
        for part, flags in parts:
            self.flags[part * len(flags):(part + 1) * len(flags)] = np.frombuffer(flags, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - self.bits)
        return (self.flags[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_hashes(words: Words, langs: np.ndarray, longest: int,
                  survivors: Survivors | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the places where a phrase of so many words starts, and
    its hashes, mixed with the language's. Phrases that hold one which did not
    survive are left out."""
    of_word = word_hashes(words.known)
    at = np.arange(len(words.ids))
    hashes = _spread(of_word[words.ids] + langs[words.doc])
    same_piece = np.append(words.piece[1:] == words.piece[:-1], False)
    for length in range(1, longest + 1):
        if length > 1:
            starts = np.zeros(len(words.ids) + 1, bool)
            starts[at] = True
            longer = starts[at + 1] & same_piece[at]
            at = at[longer]
            hashes = _spread(hashes[longer] + of_word[words.ids[at + length - 1]])
        if survivors and length <= survivors.longest:
            kept = survivors.has(hashes)
            at, hashes = at[kept], hashes[kept]
        yield length, at, hashes


def _cut(texts: pa.Array, langs: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Very long texts in pieces of about a chunk, cut where a piece ends anyway."""
    out, whose = [], []
    for text, lang in zip(texts.cast(pa.large_binary()).to_pylist(), langs.to_pylist()):
        while text and len(text) > CHUNK and (end := _BREAK.search(text, CHUNK)):
            out.append(text[:end.end()])
            whose.append(lang)
            text = text[end.end():]
        out.append(text)
        whose.append(lang)
    return pa.array(out, pa.large_binary()), pa.array(whose, pa.string())


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array, np.ndarray]]:
    """Words, distinct languages and the language number of each text, chunk by chunk."""
    for table in merged(batches, CHUNK):
        texts, langs = table["text"].combine_chunks(), table["lang"].combine_chunks()
        if len(texts) and pc.max(pc.binary_length(texts)).as_py() > CHUNK:
            texts, langs = _cut(texts, langs)
        langs = langs.dictionary_encode()
        data, ends = text_bytes(texts)
        bounds = np.flatnonzero(np.diff(ends[:-1] // CHUNK, prepend=-1, append=len(data) + 1))
        for a, b in zip(bounds, bounds[1:]):
            yield (find_words(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a], BLANKS, BREAKS, small=True),
                   langs.dictionary, langs.indices.to_numpy()[a:b])


class MisraGries:
    """Counts of the frequent numbers among many. Any number that occurs more than
    mass / (capacity + 1) times keeps a counter; each counter is at most `lost` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in another summary; several at a time are merged."""
        self._new.append((keys, counts))
        if sum(len(k) for k, _ in self._new) > max(self.capacity, MERGED_AT_ONCE):
            self.merge()

    def merge(self) -> None:
        keys, counts = map(np.concatenate, zip((self.keys, self.counts), *self._new))
        self._new = []
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(first) > self.capacity:
            least = np.partition(self.counts, len(first) - self.capacity - 1)[len(first) - self.capacity - 1]
            left = self.counts > least
            self.keys, self.counts, self.lost = self.keys[left], self.counts[left] - least, self.lost + int(least)

    def reaching(self, threshold: int) -> np.ndarray:
        """All numbers that may occur `threshold` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= threshold]


def _may_be_frequent(texts: DataFrame, lengths: range, min_count: int, bits: int, part_bits: int,
                     known: Survivors | None) -> Survivors:
    """The phrases of these lengths that can occur `min_count` times in their language."""
    held = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each hash partition of a chunk its mass, and its distinct hashes with their counts."""
        for words, langs, lang in _chunks(batches):
            found = [h for n, _, h in phrase_hashes(words, word_hashes(langs)[lang], lengths[-1], held.value) if n in lengths]
            hashes = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(hashes))).astype(np.uint32)
            hashes = hashes[first]
            parts, at = np.unique(hashes >> np.uint64(64 - part_bits), return_index=True)
            keys = (hashes << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
            ends = [*at[1:], len(keys)]
            rows = [(int(p), int(counts[a:b].sum(dtype=np.int64)), keys[a:b].tobytes(), counts[a:b].tobytes())
                    for p, a, b in zip(parts, at, ends)]
            rows = [(p, mass, None, None) for p, mass, _, _ in rows] + [(p, None, k, c) for p, _, k, c in rows]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                                                 ["part", "mass", "keys", "counts"])

    def flags(part: int, summary: MisraGries) -> pa.RecordBatch:
        bit = np.unique(summary.reaching(min_count) >> np.uint32(32 - bits + part_bits))
        out = np.zeros(1 << (bits - part_bits), bool)
        out[bit] = True
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                           "flags": pa.array([np.packbits(out, bitorder="little").tobytes()], pa.binary())})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One partition after the other: its masses come first and set the capacity."""
        part, mass, summary = None, 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                now, more, keys, counts = (batch.column(c)[row].as_py() for c in range(4))
                if now != part:
                    if summary:
                        yield flags(part, summary)
                    part, mass, summary = now, 0, None
                if keys is None:
                    mass += more
                    continue
                summary = summary or MisraGries(mass // min_count + 1)
                summary.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64))
        if summary:
            yield flags(part, summary)

    counted = texts.mapInArrow(count, "part int, mass long, keys binary, counts binary")
    found = (counted.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
             .mapInArrow(summarise, "part int, flags binary").collect())  # 2 ** bits bits at most
    out = Survivors(bits, lengths[-1], ((r.part, bytes(r.flags)) for r in found))
    if known:
        out.flags |= known.flags
    return out


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = 5, filter_bits: int = 28) -> DataFrame:
    """(lang, words, phrase, freq): every phrase of 1 to `longest` words that occurs
    `min_count` times or more in its language, and for each language a row with
    0 words, an empty phrase and the number of all words.

    `filter_bits` bounds what each task holds of the phrases that may be frequent
    (2 ** 28 bits are 32 MB). Where more phrases survive than that can tell apart,
    more rare ones are counted too, and dropped at the end."""
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(max(LEAST_PARTITIONS, size.bit_length() - PARTITION_BYTES), filter_bits - 3)
    survivors = None
    for lengths in (range(1, min(longest, 2) + 1), range(3, longest + 1)):
        if lengths:
            survivors = _may_be_frequent(texts, lengths, min_count, filter_bits, part_bits, survivors)
    held = texts.sparkSession.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The survivors of each chunk, in one block of phrases for each hash partition."""
        for words, langs, lang in _chunks(batches):
            of_word = lang[words.doc].astype(np.int64)
            found = [(langs, pa.array([b""] * len(langs), pa.large_binary()), np.bincount(of_word, minlength=len(langs)))]
            codes = of_word.copy()
            for length, at, _ in phrase_hashes(words, word_hashes(langs)[lang], longest, held.value):
                if not len(at):
                    break
                # Equal numbers for equal phrases, from the number of all words but the last, and the last word's.
                codes[at], first, counts = renumbered(codes[at] * len(words.known) + words.ids[at + length - 1])
                start = at[first]
                phrases = pc.binary_join_element_wise(*(words.known.take(pa.array(words.ids[start + k])) for k in range(length)),
                                                      pa.scalar(b" ", pa.large_binary()))
                found.append((langs.take(pa.array(of_word[start])), phrases, counts))
            whose, phrases, counts = (pa.concat_arrays([pa.array(x) for x in column]) for column in zip(*found))
            part = word_hashes(phrases) >> np.uint64(64 - part_bits)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            starts = pa.array([*starts, len(order)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.astype(np.int32)), *(pa.ListArray.from_arrays(starts, column.take(pa.array(order)).cast(kind))
                                                     for column, kind in ((whose, pa.string()), (phrases, pa.binary()), (counts, pa.int64())))],
                ["part", "lang", "phrase", "freq"])

    def summed(blocks: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(blocks).group_by(["lang", "phrase"]).aggregate([("freq", "sum")]).rename_columns(["lang", "phrase", "freq"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums the blocks of one partition after the other."""
        part, held_blocks, size = None, [], 0

        def frequent() -> Iterator[pa.RecordBatch]:
            if held_blocks:
                table = summed(held_blocks)
                enough = pc.or_(pc.greater_equal(table["freq"], min_count), pc.equal(table["phrase"], pa.scalar(b"")))
                yield from table.filter(enough).to_batches()

        for batch in batches:
            for row in range(batch.num_rows):
                if (now := batch.column(0)[row].as_py()) != part:
                    yield from frequent()
                    part, held_blocks, size = now, [], 0
                block = pa.Table.from_arrays([batch.column(c)[row].values for c in (1, 2, 3)], ["lang", "phrase", "freq"])
                held_blocks.append(block)
                size += len(block)
                if size > 2 * len(held_blocks[0]) + MERGED_AT_ONCE:
                    held_blocks = [summed(held_blocks)]
                    size = len(held_blocks[0])
        yield from frequent()

    return (texts.mapInArrow(count, "part int, lang array<string>, phrase array<binary>, freq array<long>")
            .repartition("part").sortWithinPartitions("part").mapInArrow(add, "lang string, phrase binary, freq long")
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "freq")
            .select("lang", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words"), "phrase", "freq"))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, longest: int = 5, covered_percent: int = 100,
                 filter_bits: int = 28) -> DataFrame:
    """The strongest phrases of 2 to `longest` words of each language: lang, rank,
    phrase, a, l, r, n, score.

    A phrase that occurs `a` times is cut in two where that explains it best: into
    parts that occur `l` and `r` times among `n` words, so that 1000 * a * n / (l * r),
    rounded down, is least. That is its score: how much more often than by chance the
    parts meet. A phrase is left out if a longer one that holds it is (nearly) as
    frequent: at least `covered_percent` of `a`.

    Texts are split at blanks into words and at punctuation and line ends into
    pieces; A-Z count as small letters. A null text is empty, a null language is
    `und`. Repeated rows count each time. No documents give no rows."""
    counts = stored(phrase_counts(docs, min_count, longest, filter_bits), "phrases")
    phrases = counts.where("words > 1")
    words = F.split("phrase", " ")

    # Each phrase with the parts of each cut; each part is some phrase of the table.
    cut = phrases.select("lang", "phrase", F.col("freq").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", F.array_join(F.slice("w", 1, F.col("cut")), " ").alias("head"),
                     F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("tail"))
    part = counts.where("words > 0")
    cut = (cut.join(part.select("lang", F.col("phrase").alias("head"), F.col("freq").alias("l")), ["lang", "head"])
           .join(part.select("lang", F.col("phrase").alias("tail"), F.col("freq").alias("r")), ["lang", "tail"])
           .join(counts.where("words = 0").select("lang", F.col("freq").alias("n")), "lang"))
    a, l, r, n = (f"cast({c} as decimal(16,0))" for c in "alrn")  # products pass 64 bits
    score = F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")
    scored = (cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
              .select("lang", "phrase", "best.*"))

    # The highest frequency among the longer phrases around each phrase.
    spans = [(first, size) for size in range(2, longest) for first in range(1, longest - size + 2)]
    inner = phrases.where("words > 2").select("lang", F.col("freq").alias("around"), words.alias("w"), "words")
    inside = F.array(*(F.when((F.col("words") > size) & (F.col("words") >= first + size - 1), F.array_join(F.slice("w", first, size), " "))
                       for first, size in spans)).cast("array<string>")
    inner = inner.select("lang", "around", F.explode(F.array_compact(inside)).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    left = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))))

    # A language may hold most phrases: first the best of each share of them, then the best of those.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", share], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return left.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in `documents`."""
    return collocations(read_table(spark, tables_dir, "documents"))
