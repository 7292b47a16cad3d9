"""Each query against its reference SQL in DuckDB, on the test tables."""

from __future__ import annotations

import pytest

from moodwire.plans import authors, ingest
from tests.compare import assert_same_bag, duck


def test_ingest_matches_reference_sql(spark, data_root):
    """Messages equal the reference rows; the payload's escaping is free, so it
    is checked by decoding it back to [timestamp_ms, text]."""
    from pyspark.sql import functions as F
    from moodwire.operators.ingest import parse_message_values
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        got = ingest.ingest_status_feed(spark, tables)
        assert_same_bag(got.select("feed_offset", "topic", "timestamp_ms", "text").collect(),
                        duck(tables).execute(ingest.INGEST_STATUS_FEED_SQL).fetchall())
        back = parse_message_values(got.select(F.col("feed_offset").alias("msg_offset"),
                                               F.lit(None).cast("timestamp").alias("enqueued_at"),
                                               "value", "timestamp_ms", "text")
                                    .withColumnsRenamed({"timestamp_ms": "ts0", "text": "text0"}))
        bad = back.where(F.col("reason").isNotNull() | (F.col("text") != F.col("text0"))
                         | (F.col("timestamp_ms") != F.col("ts0").cast("bigint")))
        assert bad.count() == 0
