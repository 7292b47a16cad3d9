"""Standalone jobs end to end: ingest from raw text lines to message lines
and a quarantine table, and table compaction by day."""

from __future__ import annotations

import itertools
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodwire.operators import ingest as I
from moodwire.plans import ingest as ingest_plans
from moodwire.sources import tables as store
from moodwire.sources.tables import RESULT_TABLES, read_result


def test_ingest_job_from_raw_text_lines(spark, data_root):
    tables = f"{data_root}/odd"
    feed = spark.read.parquet(f"{tables}/status_feed.parquet")
    src = tempfile.mkdtemp(prefix="moodwire-raw-")
    # Raw landed lines, one JSON text per line (null lines cannot be written).
    feed.where(F.col("value").isNotNull()).where(~F.col("value").contains("\n")) \
        .select("value").write.mode("overwrite").text(f"{src}/lines")
    out = tempfile.mkdtemp(prefix="moodwire-ingest-")
    paths = ingest_plans.run_ingest(spark, f"{src}/lines", out, fmt="text")
    lines = spark.read.text(paths["messages"])
    decoded = I.parse_message_values(lines.select(F.lit(0).cast("bigint").alias("msg_offset"),
                                                  F.lit(None).cast("timestamp").alias("enqueued_at"), "value"))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    got = Counter((r.timestamp_ms, r.text) for r in decoded.collect())
    raw = feed.where(F.col("value").isNotNull()).where(~F.col("value").contains("\n"))
    want_df = ingest_plans.ingest_messages(raw)
    want = Counter((int(r.timestamp_ms), r.text) for r in want_df.collect())
    assert got == want
    rejects = spark.read.parquet(paths["rejects"])
    want_rejects = I.rejected_statuses(I.parse_status_lines(raw))
    assert Counter(r.value for r in rejects.collect()) == Counter(r.value for r in want_rejects.collect())


def test_each_input_adds_to_the_queue_and_the_quarantine(spark):
    """Two landed files of made-up lines that partly agree, each ingested twice."""
    root = tempfile.mkdtemp(prefix="moodwire-inputs-")
    status = '{"id": %d, "text": "trump muslim ban", "timestamp_ms": "1772409600000", "lang": "en"}'
    inputs = {"monday": [status % 1, status % 1, "broken", "broken", status % 2], "tuesday": [status % 1, "broken", status % 3]}
    for name, lines in inputs.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{root}/{name}/lines")
    one = ingest_plans.ingest_messages(
        spark.createDataFrame([(1, None, status % 1)], "feed_offset long, received_at timestamp, value string")).count()
    assert one > 0
    for name, messages, rejects in (("monday", 3, 2), ("tuesday", 5, 3), ("monday", 5, 3), ("tuesday", 5, 3)):
        paths = ingest_plans.run_ingest(spark, f"{root}/{name}/lines", f"{root}/out", fmt="text")
        assert spark.read.text(paths["messages"]).count() == messages * one
        kept = spark.read.parquet(paths["rejects"])
        assert kept.count() == rejects and kept.select("source", "feed_offset").distinct().count() == rejects


def test_compaction_switches_all_tables_at_once_without_changing_rows(spark, data_root, monkeypatch):
    tables = f"{data_root}/odd"
    target = tempfile.mkdtemp(prefix="moodwire-compact-")
    src = {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in RESULT_TABLES}
    for name in RESULT_TABLES:
        store.replace_batches(spark, src[name], target, name)
    seen = []

    def read_before_switch(*args, **kwargs):
        seen.append(Counter(read_result(spark, target, "sentiments").collect()))
        return write(*args, **kwargs)

    write = store._write_parts
    monkeypatch.setattr(store, "_write_parts", read_before_switch)
    new = store.compact_store(spark, target)
    assert seen == [Counter(src["sentiments"].collect())] * len(RESULT_TABLES)
    for name in RESULT_TABLES:
        assert store.result_path(spark, target, name) == f"{new}/{name}"
        parts = [d for d in os.listdir(f"{new}/{name}") if d.startswith("day=")]
        back = read_result(spark, target, name)
        assert Counter(back.collect()) == Counter(src[name].collect())
        # Every file of a day partition holds only that day's rows.
        days = back.withColumn("_d", F.to_date(F.col("process_time"))).select("_d").distinct().count()
        assert days == len(parts)


def test_compaction_refuses_a_store_that_changes_meanwhile(spark, data_root, monkeypatch):
    target = tempfile.mkdtemp(prefix="moodwire-compact-busy-")
    batches = spark.read.parquet(f"{data_root}/sf0.001/batches.parquet")
    store.replace_batches(spark, batches, target, "batches")
    write, numbers = store._write_parts, itertools.count()

    def write_while_a_stream_writes(*args, **kwargs):
        store.write_source(batches.limit(1), target, "batches", f"stream-{next(numbers)}")
        return write(*args, **kwargs)

    monkeypatch.setattr(store, "_write_parts", write_while_a_stream_writes)
    with pytest.raises(RuntimeError, match="changed during compaction"):
        store.compact_store(spark, target)
    assert read_result(spark, target, "batches").count() == batches.count() + len(RESULT_TABLES)
