"""Exact top-k search by integer inner product over a bit-sliced index.

The index keeps vectors in blocks. Each component is a small integer, stored as
one bitmap per binary digit over the rows of a block. The scores of a query
against a whole block are a weighted sum of those bitmaps, added with carry-save
adders on 64 rows per machine word. The best rows are then picked from the most
significant digit of the sum downward. Digits too small to matter are left
out of the sum; rows that they could still lift into the result are scored exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.llm.shared import stored
from moodwire.sources.tables import read_table, work_dir

FOUND = "query_row long, query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x), x taken as double. Rows
    without a vector, or with a null or non-finite component, are left out."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * scale).cast("long"))
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(~bad).select(
        F.col("vec_id").cast("long"), x.alias("v"))


class SlicedBlock:
    """Bitmaps of the components of up to some thousand integer vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.low = ids, rows.min(axis=0)
        self.rows = rows.astype(np.result_type(*map(np.min_scalar_type, (-1, rows.min(initial=0), rows.max(initial=0)))))
        above = (rows - self.low).T.astype(np.uint64)  # never negative
        self.digits = max(1, int(above.max(initial=0)).bit_length())
        bits = (above[:, None, :] >> np.arange(self.digits, dtype=np.uint64)[None, :, None] & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(bits, axis=2, bitorder="little")
        wide = np.zeros((*packed.shape[:2], -(-packed.shape[2] // 8) * 8), np.uint8)
        wide[:, :, :packed.shape[2]] = packed
        self.slices = wide.view("<u8")
        self.valid = np.packbits(np.arange(self.slices.shape[2] * 64) < len(ids), bitorder="little").view("<u8")

    def top(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the k best, ties included, and their exact scores."""
        if len(self.ids) <= k:
            rows = np.arange(len(self.ids))
        else:
            sums, lost = self._sum(query, skip)
            rows = self._at_least(sums, self._kth(sums, k) - lost)
        return rows, self.rows[rows] @ query

    def _sum(self, query: np.ndarray, skip: int) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the digits, from 2**skip up, of each row's score plus a
        constant; and the most that the digits left out can add, in 2**skip.

        A negative factor is turned positive by counting the zeros of its
        component's bitmaps instead of the ones."""
        size = np.abs(query)
        part, place = np.nonzero(size[:, None] >> np.arange(max(1, int(size.max(initial=0)).bit_length())) & 1)
        part, place = np.repeat(part, self.digits), np.repeat(place, self.digits)
        digit = np.tile(np.arange(self.digits), len(part) // self.digits)
        weight = place + digit
        lost = int((1 << weight[weight < skip]).sum())
        planes = {}
        for w in range(skip, int(weight.max(initial=0)) + 1):
            at = weight == w
            planes[w] = self.slices[part[at], digit[at]] ^ np.where(query[part[at]] < 0, ~np.uint64(0), np.uint64(0))[:, None]
        sums, w = [], skip
        while w in planes:
            rest = planes.pop(w)
            carried = []
            while len(rest) > 2:
                n = len(rest) // 3
                a, b, c = rest[:n], rest[n:2 * n], rest[2 * n:3 * n]
                both = a ^ b
                carried.append((a & b) | (both & c))
                rest = np.concatenate((both ^ c, rest[3 * n:]))
            if len(rest) == 2:
                carried.append((rest[0] & rest[1])[None])
                rest = (rest[0] ^ rest[1])[None]
            sums.append(rest[0] if len(rest) else np.zeros_like(self.valid))
            if carried:
                planes[w + 1] = np.concatenate(([planes[w + 1]] if w + 1 in planes else []) + carried)
            w += 1
        return sums, -(-lost >> skip)

    def _kth(self, sums: list[np.ndarray], k: int) -> int:
        """The k-th largest sum, found digit by digit from the top."""
        among, value = self.valid, 0
        for digit in range(len(sums) - 1, -1, -1):
            ones = among & sums[digit]
            n = int(np.bitwise_count(ones).sum())
            if n >= k:
                among, value = ones, value | 1 << digit
            else:
                among, k = among & ~sums[digit], k - n
        return value

    def _at_least(self, sums: list[np.ndarray], value: int) -> np.ndarray:
        """Rows whose sum is at least `value`."""
        above, equal = np.zeros_like(self.valid), self.valid
        for digit in range(len(sums) - 1, -1, -1) if value > 0 else ():
            if value >> digit & 1:
                equal = equal & sums[digit]
            else:
                above, equal = above | (equal & sums[digit]), equal & ~sums[digit]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query among rows of (query, vec_id, score)."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    return found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 8192,
          query_bytes: int = 16 << 20, skip: int = 5) -> DataFrame:
    """The `k` best-scoring other rows for each row that `is_query` selects:
    query_id, rank, vec_id, score. Ties go to the smaller vec_id.

    The index is shuffled and written once, in blocks of about `block` rows. Queries are
    broadcast in portions of about `query_bytes`, and each portion goes over the stored
    index; a task only passes on the best rows of all its blocks. `skip` is the number of lowest binary
    digits left out of the sums; it changes the speed, not the result.
    Vectors shorter than the longest count as filled up with zeros. Repeated
    ids are rows of their own, each with its own list, but never found by a query with the same id."""
    spark = vectors.sparkSession
    rows = stored(quantised(vectors.select("vec_id", "embedding"), scale).withColumn("row", F.monotonically_increasing_id()), "quantised")
    asked = rows.where(is_query)
    n_rows, n_queries, width = rows.agg(F.count("*"), F.count_if(is_query), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks, portions = -(-n_rows // block) or 1, -(-n_queries * width * 8 // query_bytes) or 1

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), width), np.int64)
        for i, v in enumerate(vectors):
            out[i, :len(v)] = v
        return out

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"index": [pickle.dumps(SlicedBlock(rows["vec_id"].to_numpy(), matrix(rows["v"])))]})

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n))

    index = stored(rows.groupBy(dealt(blocks).alias("block")).applyInPandas(build, "index binary"), "sliced-index")
    path = work_dir(spark, "nearest")
    for portion in range(portions):
        part = asked.where(dealt(portions) == portion).select("row", "vec_id", "v").toPandas()
        queries = spark.sparkContext.broadcast((part["row"].to_numpy(np.int64), part["vec_id"].to_numpy(np.int64), matrix(part["v"])))

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            query_rows, query_ids, wanted = queries.value
            best = np.zeros((0, 3), np.int64)
            for sliced in (pickle.loads(x.as_py()) for batch in batches for x in batch.column("index")):
                found = [best]
                for i, (query_id, query) in enumerate(zip(query_ids, wanted)):
                    own = int((sliced.ids == query_id).sum())
                    at, scores = sliced.top(query, k + own, skip)
                    other = sliced.ids[at] != query_id
                    found.append(np.stack((np.full(other.sum(), i), sliced.ids[at[other]], scores[other]), axis=1))
                best = _best(np.concatenate(found), k)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (query_rows[best[:, 0]], query_ids[best[:, 0]], best[:, 1], best[:, 2]))],
                                             ["query_row", "query_id", "vec_id", "score"])

        order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        (index.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
        queries.unpersist()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


NEAREST_VECTORS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.v::DOUBLE[], r.v::DOUBLE[])::BIGINT AS score
    FROM v q JOIN v r ON q.vec_id <> r.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM s QUALIFY rank <= 5
"""
