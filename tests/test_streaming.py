"""Streams equal their batch counterparts, also when stopped and restarted
from the checkpoint part-way through the input."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F
from moodwire.plans import ingest as ingest_plans
from moodwire.sources.feed import read_status_lines
from moodwire.sources.tables import read_result
from moodwire.streaming import live


def _split_copy(spark, src: str, parts: int) -> tuple[str, list]:
    """Write a table as `parts` files in a fresh folder; return the folder
    and the DataFrames of the parts still to be added."""
    df = spark.read.parquet(src)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    folder = tempfile.mkdtemp(prefix="moodwire-stream-src-")
    pieces[0].write.mode("append").parquet(folder)
    return folder, pieces[1:]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_live_counts_survive_restart(spark, data_root):
    src = f"{data_root}/sf0.01/hashtags.parquet"
    schema = spark.read.parquet(src).schema
    folder, rest = _split_copy(spark, src, 3)
    out = tempfile.mkdtemp(prefix="moodwire-live-")
    keys, aggs = [F.lower("hashtag").alias("hashtag")], [F.count(F.lit(1)).alias("freq")]

    def run():
        s = _stream(spark, folder, schema).where(F.col("hashtag").isNotNull())
        live.live_aggregate(s, keys, aggs, f"{out}/state", f"{out}/ck")

    run()
    for piece in rest:
        piece.write.mode("append").parquet(folder)
        run()
    got = {r.hashtag: r.freq for r in live.read_latest(spark, f"{out}/state", ["hashtag"]).collect()}
    h = spark.read.parquet(src).where(F.col("hashtag").isNotNull())
    want = {r.hashtag: r["count"] for r in h.groupBy(F.lower("hashtag").alias("hashtag")).count().collect()}
    assert got == want


def test_stream_ingest_equals_batch(spark, data_root):
    tables = f"{data_root}/sf0.01"
    src = f"{tables}/status_feed.parquet"
    schema = spark.read.parquet(src).schema
    folder, rest = _split_copy(spark, src, 2)
    out = tempfile.mkdtemp(prefix="moodwire-stream-ingest-")

    def run():
        live.run_stream_ingest(_stream(spark, folder, schema), out, f"{out}/ck")

    run()
    rest[0].write.mode("append").parquet(folder)
    run()
    got = live.read_batches(spark, f"{out}/messages").select("feed_offset", "topic", "text")
    want = ingest_plans.ingest_status_feed(spark, tables).select("feed_offset", "topic", "text")
    assert Counter(got.collect()) == Counter(want.collect())
    rejects = live.read_batches(spark, f"{out}/rejects").select("feed_offset", "reason")
    want_rej = ingest_plans.quarantine_bad_statuses(spark, tables).select("feed_offset", "reason")
    assert Counter(rejects.collect()) == Counter(want_rej.collect())


def test_replayed_micro_batch_leaves_tables_unchanged(spark, data_root):
    import datetime as dt
    tables = f"{data_root}/sf0.001"
    target = tempfile.mkdtemp(prefix="moodwire-replay-")
    lex = spark.read.parquet(f"{tables}/lexicon.parquet").select("word", "valence")
    mods = spark.read.parquet(f"{tables}/modifiers.parquet").select("word", "kind")
    batch = spark.read.parquet(f"{tables}/message_queue.parquet")
    clocks = iter([dt.datetime(2026, 3, 2, 10, 0, 5), dt.datetime(2026, 3, 2, 11, 0, 0)])
    sink = live.analysis_batch_writer(lex, mods, target, "run", clock=lambda: next(clocks))
    sink(batch, 7)
    first = {n: Counter(read_result(spark, target, n).collect())
             for n in ("sentiments", "hashtags", "terms", "batches")}
    sink(batch, 7)
    second = {n: Counter(read_result(spark, target, n).collect())
              for n in ("sentiments", "hashtags", "terms", "batches")}
    assert first == second
    assert {r.process_time for r in first["batches"]} == {dt.datetime(2026, 3, 2, 10, 0, 5)}
    # An empty micro-batch adds no batches row.
    sink(batch.limit(0), 8)
    assert read_result(spark, target, "batches").count() == 1


def test_stream_dedupe_keeps_smallest_offset_across_restart(spark, data_root):
    tables = f"{data_root}/sf0.01"
    df = spark.read.parquet(f"{tables}/status_feed.parquet")
    cut = df.selectExpr("percentile_approx(feed_offset, 0.5)").first()[0]
    folder = tempfile.mkdtemp(prefix="moodwire-dedupe-src-")
    out = tempfile.mkdtemp(prefix="moodwire-dedupe-")
    # The later half arrives first, so smaller offsets have to win after the restart.
    for half in (df.where(F.col("feed_offset") > cut), df.where(F.col("feed_offset") <= cut)):
        half.write.parquet(folder, mode="append")
        live.run_stream_dedupe(_stream(spark, folder, df.schema), f"{out}/statuses", f"{out}/ck")
    got = live.read_latest(spark, f"{out}/statuses", ["status_id"]).select("status_id", "first.*")
    want = ingest_plans.dedupe_status_deliveries(spark, tables).select(
        "status_id", "feed_offset", "received_at", "text")
    assert Counter(got.collect()) == Counter(want.collect())


def test_streams_over_empty_tables_give_empty_results(spark, data_root):
    tables = tempfile.mkdtemp(prefix="moodwire-empty-")
    for name in ("status_feed", "message_queue", "hashtags", "sentiments", "batches", "lexicon", "modifiers"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tables}/{name}.parquet")
    for query in (live.stream_ingest_status_feed, live.stream_analyze_messages, live.live_hashtag_counts,
                  live.windowed_hashtag_counts, live.stream_dedupe_statuses):
        assert query(spark, tables).collect() == [], query.__name__
    assert tuple(live.live_run_stats(spark, tables).first()) == (0, 0, 0)


def test_text_lines_stream(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/status_feed.parquet").where("value is not null")
    folder = tempfile.mkdtemp(prefix="moodwire-text-src-")
    feed.select("value").write.mode("append").text(folder)
    out = tempfile.mkdtemp(prefix="moodwire-text-")
    live.run_stream_ingest(read_status_lines(spark, folder, "text", streaming=True), out, f"{out}/ck")
    got = live.read_batches(spark, f"{out}/messages").select("topic", "text")
    want = ingest_plans.ingest_status_feed(spark, f"{data_root}/sf0.001").select("topic", "text")
    assert Counter(got.collect()) == Counter(want.collect())
