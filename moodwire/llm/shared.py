"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.sources.tables import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once to the cluster's shared folder and read it back.

    Later steps then reread files instead of repeating the work, and a lost
    executor costs only its own tasks."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[pa.Table]:
    """The rows of Arrow batches in tables of about `max_bytes`, a single
    longer row aside: array code then runs over long arrays in bounded memory."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            held.append(part := batch.slice(at, rows))
            size += part.nbytes
            if size >= max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


#: Names each row of a table for the stages that keep or drop single rows.
ROW_KEY = "_corpus_row"


def with_row_keys(docs: DataFrame, renew: bool = False) -> DataFrame:
    """The documents with a stored unique key for each row. Keys that they
    have already are kept, unless `renew` is set."""
    if ROW_KEY in docs.columns and not renew:
        return docs
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "numbered")


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is among `keys`."""
    return docs.join(keys.select(ROW_KEY), ROW_KEY, "left_semi")
