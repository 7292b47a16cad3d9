"""Sources and sinks of the ingest stage: landed status lines and queued
messages, as files (text or Parquet) or any Spark source with a `value`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_QUEUE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_status_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                      streaming: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Landed status lines with columns feed_offset, received_at, value.

    Parquet input carries all three; raw text files (one JSON line per
    status) get a row number as feed_offset (null in a stream) and no arrival time."""
    reader = (spark.readStream if streaming else spark.read).options(**(options or {}))
    if fmt == "text":
        return reader.text(path).select(_row_number(streaming).alias("feed_offset"),
                                        F.lit(None).cast("timestamp").alias("received_at"), "value")
    return reader.schema(STATUS_FEED_SCHEMA).format(fmt).load(path)


def _row_number(streaming: bool) -> Column:
    """An offset for rows whose source has none; null in a stream, where no
    numbering would survive a restart."""
    return F.lit(None).cast("bigint") if streaming else F.monotonically_increasing_id()


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Queued messages with columns msg_offset, enqueued_at, value. For other
    sources (e.g. a message broker), any `value` column is cast to a string.

    A broker numbers each of its partitions from 0, so its partition goes into
    the upper 16 bits of msg_offset. Rows without an offset get a row number
    (null in a stream)."""
    reader = (spark.readStream if streaming else spark.read).options(**(options or {}))
    if fmt in ("parquet", "orc", "json"):
        return reader.schema(MESSAGE_QUEUE_SCHEMA).format(fmt).load(path)
    df = reader.format(fmt).load(path) if path else reader.format(fmt).load()
    offset = F.col("offset").cast("bigint") if "offset" in df.columns else _row_number(streaming)
    if "offset" in df.columns and "partition" in df.columns:
        offset = F.shiftleft(F.col("partition").cast("bigint"), 48) + offset
    ts = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    return df.select(offset.alias("msg_offset"), ts.cast("timestamp").alias("enqueued_at"),
                     F.col("value").cast("string").alias("value"))


def input_name(path: str) -> str:
    """Names the input at a path among those that share a queue and a quarantine."""
    path = path.rstrip("/")
    return f"{path.rsplit('/', 1)[-1][:100]}-{hashlib.md5(path.encode()).hexdigest()[:8]}"


def write_messages(messages: DataFrame, path: str | None = None, fmt: str = "text", mode: str = "overwrite",
                   options: dict[str, str] | None = None, source: str | None = None) -> None:
    """Publish message payloads (one JSON array each) to any Spark sink that
    takes a `value` column: text files by default, or a message broker whose
    connector is installed (then with mode "append").

    With `source`, which names the input that they come from, messages are added to
    those of other inputs under `path`, and replace what an earlier run over the same
    input left, complete or not. Parquet files keep all columns, others the payload."""
    rows = messages if fmt == "parquet" else messages.select("value")
    rows.write.format(fmt).mode(mode).options(**(options or {})).save(path if source is None else f"{path}/source={source}")
