"""Structured Streaming jobs: ingest and analysis as micro-batches, and
running aggregates kept current as the stored tables grow.

Every query has a checkpoint location, so a restart resumes from the last
committed micro-batch. Sinks are idempotent: each micro-batch writes its own
partition with dynamic partition overwrite, so a micro-batch replayed after a
failure replaces its own output instead of adding to it. The analysis writes to
the store that the batch analysis and the reports use.

Running aggregates have no watermark (late rows are never dropped) and run in
update mode: each micro-batch writes only the keys it changed, and a reader
takes each key's row from the latest micro-batch that touched it
(`read_latest`). The state lives in the state store, partitioned by key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodwire import config
from moodwire.functions.timefn import hour_epoch_ms, status_time, utc_day
from moodwire.operators import analysis as A
from moodwire.operators import ingest as I
from moodwire.operators.reports import labelled
from moodwire.plans import ingest as ingest_plans
from moodwire.plans import reports as report_plans
from moodwire.plans.analysis import run_analysis
from moodwire.sources.feed import read_messages
from moodwire.sources.tables import (path_exists, read_result, read_table, table_path, work_dir,
                                     write_rejects, write_source)

BATCH_COL = "batch_id"
# Files per micro-batch, so that a first run over a long backlog takes it in portions.
MAX_FILES = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int = MAX_FILES) -> DataFrame:
    """A stored table read as a stream from its first row."""
    schema = read_table(spark, tables_dir, name).schema
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: stream its folder, restricted to that file.
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent micro-batch write: replace this batch's partition."""
    (df.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def prepare_sink(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Store the columns of a new sink in an empty file, so that a stream
    without output reads back as an empty table."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{BATCH_COL}=-1")


def run_until_caught_up(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        *, output_mode: str = "append", trigger: dict | None = None) -> None:
    """Run a checkpointed query with `foreachBatch`; by default process all
    available input (availableNow) and stop."""
    trig = trigger or {"availableNow": True}
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(**trig).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows a stream sink wrote, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of each key of an update-mode sink: its row from the
    latest micro-batch that touched it. Without keys, always one row."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def live_aggregate(stream: DataFrame, keys: list[Column], aggs: list[Column], out: str,
                   checkpoint: str, trigger: dict | None = None) -> None:
    """Maintain grouped aggregates of a stream in an update-mode sink."""
    agg = stream.groupBy(*keys).agg(*aggs)
    prepare_sink(stream.sparkSession, out, agg.schema)
    run_until_caught_up(agg, lambda df, bid: write_batch(df, out, bid), checkpoint,
                        output_mode="update", trigger=trigger)


# ---------------------------------------------------------------- ingest

def run_stream_ingest(lines: DataFrame, out_dir: str, checkpoint: str, *,
                      languages: Iterable[str] = config.DEFAULT_LANGUAGES,
                      track: Iterable[str] = config.DEFAULT_TRACK,
                      topics: Iterable[str] = config.TOPIC_PHRASES,
                      trigger: dict | None = None) -> None:
    """Ingest a stream of status lines: messages to `out_dir/messages` and
    rejected lines to `out_dir/rejects`, per micro-batch."""
    langs, trk, tps = list(languages), list(track), list(topics)

    def messages(parsed: DataFrame) -> DataFrame:
        kept = I.status_messages(I.track_filter(I.usable_statuses(parsed), langs, trk), tps)
        return kept.select("feed_offset", "topic", "timestamp_ms", "text", "value")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = I.parse_status_lines(batch).persist()
        try:
            write_batch(I.rejected_statuses(parsed), f"{out_dir}/rejects", batch_id)
            write_batch(messages(parsed), f"{out_dir}/messages", batch_id)
        finally:
            parsed.unpersist()

    parsed_lines = I.parse_status_lines(lines)
    prepare_sink(lines.sparkSession, f"{out_dir}/rejects", I.rejected_statuses(parsed_lines).schema)
    prepare_sink(lines.sparkSession, f"{out_dir}/messages", messages(parsed_lines).schema)
    run_until_caught_up(lines, sink, checkpoint, trigger=trigger)


def stream_ingest_status_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream-ingest")
    run_stream_ingest(stream_table(spark, tables_dir, "status_feed"), out, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/messages")


# ---------------------------------------------------------------- analysis

def run_name(spark: SparkSession, checkpoint: str) -> str:
    """Name of the run that a checkpoint belongs to: made up at its first start
    and kept beside its offsets. A new checkpoint is a new run, whose
    micro-batches count from 0 again without replacing those of other runs."""
    path = f"{checkpoint.rstrip('/')}/run"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "value string").write.mode("overwrite").text(path)
    return spark.read.text(path).first()["value"]


def batch_clock_reading(spark: SparkSession, target: str, source: str,
                        clock: Callable[[], dt.datetime]) -> dt.datetime:
    """The process time of a micro-batch: read once from `clock` and stored
    under `target/_clock`, so a replay of the same micro-batch reuses it."""
    path = f"{target}/_clock/{source}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(clock(),)], "process_time timestamp").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["process_time"]


def one_reading_a_second(clock: Callable[[], dt.datetime]) -> Callable[[], dt.datetime]:
    """`clock`, moved on where needed so that no two micro-batches of a stream
    share a second: their process times tell them apart."""
    last: list[dt.datetime] = []

    def read() -> dt.datetime:
        now = clock()
        if last:
            now = max(now, last[0] + dt.timedelta(seconds=1))
        last[:] = [now]
        return now

    return read


def analysis_batch_writer(lexicon: DataFrame, modifiers: DataFrame, target: str, run: str, *,
                          clock: Callable[[], dt.datetime] | None = None
                          ) -> Callable[[DataFrame, int], None]:
    """The `foreachBatch` function of the stream analysis: one clock reading
    per micro-batch (kept for replays), rejected messages to
    `target/rejected_messages`, then sentiments (with msg_offset), hashtags and
    terms, and the batches row last. An empty micro-batch writes no result rows."""
    now = one_reading_a_second(clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(microsecond=0)))
    lex_rows, mod_rows = lexicon.count(), modifiers.count()

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        source = f"{run}-{batch_id}"
        parsed = I.parse_message_values(batch).persist()
        try:
            write_rejects(I.rejected_messages(parsed), f"{target}/rejected_messages", source)
            decoded = I.decode_messages(parsed)
            if decoded.isEmpty():
                return
            stamp = F.lit(batch_clock_reading(spark, target, source, now)).cast("timestamp")
            enriched = A.enrich_messages(decoded, lexicon, modifiers, process_time=stamp,
                                         lexicon_rows=lex_rows, modifier_rows=mod_rows).persist()
            try:
                write_source(enriched.select("msg_offset", *A.SENTIMENTS_COLUMNS), target, "sentiments", source)
                write_source(A.hashtag_rows(enriched).select(*A.HASHTAGS_COLUMNS), target, "hashtags", source)
                write_source(A.term_rows(enriched).select(*A.TERMS_COLUMNS), target, "terms", source)
                write_source(A.batch_rows(enriched), target, "batches", source)
            finally:
                enriched.unpersist()
        finally:
            parsed.unpersist()

    return sink


def run_stream_analysis(queue: DataFrame, lexicon: DataFrame, modifiers: DataFrame, target: str,
                        checkpoint: str, *, trigger: dict | None = None,
                        clock: Callable[[], dt.datetime] | None = None) -> None:
    """Analyse a message stream in micro-batches (5-second processing-time
    trigger by default) with `analysis_batch_writer`."""
    run = run_name(queue.sparkSession, checkpoint)
    run_until_caught_up(queue, analysis_batch_writer(lexicon, modifiers, target, run, clock=clock),
                        checkpoint, trigger=trigger or {"processingTime": f"{config.BATCH_SECONDS} seconds"})


def stream_analyze_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = work_dir(spark, "stream-analysis")
    run_stream_analysis(stream_table(spark, tables_dir, "message_queue"), *_lexicon(spark, tables_dir), target,
                        f"{target}/_checkpoint", trigger={"availableNow": True})
    return read_result(spark, target, "sentiments", extra="msg_offset bigint")


# ---------------------------------------------------------------- whole chain

def append_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict | None = None) -> StreamingQuery:
    """Start appending a stream to files through Spark's file sink. Its log lists the
    files of committed micro-batches only, and readers of the folder, streams
    too, follow it: what a failed attempt left is never read."""
    return (stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def run_message_publisher(lines: DataFrame, out_dir: str, checkpoint: str, *, fmt: str = "parquet",
                          trigger: dict | None = None) -> None:
    """Publish the messages of a stream of status lines once each to
    `out_dir/messages`, for `read_messages` to follow, and the rejected lines to
    `out_dir/rejected_statuses`. Text files hold the payloads only."""
    parsed = I.parse_status_lines(lines)
    messages = I.status_messages(I.track_filter(I.usable_statuses(parsed))).select(
        F.col("feed_offset").alias("msg_offset"), F.col("received_at").alias("enqueued_at"), "value")
    running = [append_to_files(I.rejected_statuses(parsed), f"{out_dir}/rejected_statuses", f"{checkpoint}/rejects",
                               trigger=trigger),
               append_to_files(messages.select("value") if fmt == "text" else messages, f"{out_dir}/messages",
                               f"{checkpoint}/messages", fmt, trigger)]
    try:
        # Waiting in turns notices a failure of either.
        while not all([q.awaitTermination(1) for q in running]):
            pass
    finally:
        for q in running:
            q.stop()


def _lexicon(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "lexicon").select("word", "valence"),
            read_table(spark, tables_dir, "modifiers").select("word", "kind"))


def live_feed_to_dashboard(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The whole chain as two streams, joined by published messages in format
    `fmt`, and the dashboard snapshot of the tables that the second one wrote."""
    out = work_dir(spark, "live-chain")
    run_message_publisher(stream_table(spark, tables_dir, "status_feed"), out, f"{out}/_publisher", fmt=fmt)
    queue = read_messages(spark, f"{out}/messages", fmt, streaming=True, options={"maxFilesPerTrigger": str(MAX_FILES)})
    run_stream_analysis(queue, *_lexicon(spark, tables_dir), f"{out}/results", f"{out}/_analysis",
                        trigger={"availableNow": True})
    return report_plans.store_report(spark, f"{out}/results")


def backfill_and_follow(spark: SparkSession, tables_dir: str,
                        cutoff: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Analyse the messages queued before `cutoff` in batch and the others as a
    stream, into one store, and report over both."""
    out = work_dir(spark, "backfill")
    lexicon, modifiers = _lexicon(spark, tables_dir)
    old = F.col("enqueued_at") < F.lit(cutoff)
    run_analysis(spark, read_table(spark, tables_dir, "message_queue").where(old), lexicon, modifiers, out)
    run_stream_analysis(stream_table(spark, tables_dir, "message_queue").where(~old), lexicon, modifiers, out,
                        f"{out}/_checkpoint", trigger={"availableNow": True})
    return report_plans.store_report(spark, out)


# ---------------------------------------------------------------- running aggregates

def _live(spark: SparkSession, stream: DataFrame, keys: list[Column], key_names: list[str],
          aggs: list[Column], purpose: str) -> DataFrame:
    out = work_dir(spark, purpose)
    live_aggregate(stream, keys, aggs, f"{out}/state", f"{out}/_checkpoint")
    return read_latest(spark, f"{out}/state", key_names)


def live_hourly_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = labelled(stream_table(spark, tables_dir, "sentiments"))
    return _live(spark, s, [hour_epoch_ms("status_time").alias("hour_ms"), F.col("label").alias("sentiment")],
                 ["hour_ms", "sentiment"], [F.count(F.lit(1)).alias("n")], "live-hourly")


def live_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = stream_table(spark, tables_dir, "hashtags").where(F.col("hashtag").isNotNull())
    return _live(spark, h, [F.lower("hashtag").alias("hashtag")], ["hashtag"],
                 [F.count(F.lit(1)).alias("freq")], "live-hashtags")


def live_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = stream_table(spark, tables_dir, "terms").where(F.col("term").isNotNull())
    return _live(spark, t, [F.lower("term").alias("term")], ["term"],
                 [F.count(F.lit(1)).alias("freq")], "live-terms")


def live_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables streamed and unioned into one global aggregate."""
    s = labelled(stream_table(spark, tables_dir, "sentiments")).select(
        F.lit(1).alias("_s"), F.lit(None).cast("timestamp").alias("_pt"))
    b = stream_table(spark, tables_dir, "batches").select(
        F.lit(0).alias("_s"), F.col("process_time").alias("_pt"))
    u = s.unionByName(b)
    out = work_dir(spark, "live-run-stats")
    live_aggregate(u, [], [F.sum("_s").alias("num_processed"),
                           F.count_if(F.col("_s") == 0).alias("num_batch"),
                           F.min("_pt").alias("_first"), F.max("_pt").alias("_last")],
                   f"{out}/state", f"{out}/_checkpoint")
    cur = read_latest(spark, f"{out}/state", [])
    span = F.unix_seconds("_last") - F.unix_seconds("_first")
    return cur.select(
        F.coalesce(F.col("num_processed"), F.lit(0)).cast("bigint").alias("num_processed"),
        F.coalesce(F.col("num_batch"), F.lit(0)).cast("bigint").alias("num_batch"),
        F.when(F.col("num_batch") >= 2, (span / (F.col("num_batch") - 1)).cast("bigint"))
        .otherwise(F.lit(0)).cast("bigint").alias("avg_time_window"))


def windowed_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = stream_table(spark, tables_dir, "hashtags").where(F.col("hashtag").isNotNull())
    w = F.window("status_time", "1 hour", "15 minutes")
    res = _live(spark, h, [w.alias("w"), F.lower("hashtag").alias("hashtag")], ["w", "hashtag"],
                [F.count(F.lit(1)).alias("n")], "live-windows")
    return res.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "hashtag", "n")


def live_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (day, topic, status) kept in state; distinct statuses are the
    number of such keys, so the count is exact without a set per topic."""
    lines = stream_table(spark, tables_dir, "status_feed")
    msgs = I.status_messages(I.track_filter(I.usable_statuses(I.parse_status_lines(lines))))
    day = utc_day(status_time("timestamp_ms"))
    key = F.coalesce(F.col("status_id").cast("string"),
                     F.concat(F.lit("line:"), F.col("feed_offset").cast("string")))
    per = _live(spark, msgs, [day.alias("day"), F.col("topic"), key.alias("_k")], ["day", "topic", "_k"],
                [F.count(F.lit(1)).alias("_lines")], "live-topics")
    return per.groupBy("day", "topic").agg(F.sum("_lines").cast("bigint").alias("lines"),
                                           F.count(F.lit(1)).alias("statuses"))


def live_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = I.parse_message_values(stream_table(spark, tables_dir, "message_queue"))
    return _live(spark, q, [F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")], ["reason"],
                 [F.count(F.lit(1)).alias("n")], "live-rejects")


# ---------------------------------------------------------------- dedupe

def run_stream_dedupe(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the delivery with the smallest feed_offset of each status id of a
    stream of landed lines, also when it arrives after later ones. The deliveries
    kept so far live in the state store, keyed by id, and survive restarts
    through the checkpoint; `read_latest` gives the current ones."""
    usable = I.usable_statuses(I.parse_status_lines(lines)).where(F.col("status_id").isNotNull())
    first = F.min(F.struct("feed_offset", "received_at", "text")).alias("first")
    live_aggregate(usable, [F.col("status_id")], [first], out, checkpoint, trigger)


def stream_dedupe_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream-dedupe")
    run_stream_dedupe(stream_table(spark, tables_dir, "status_feed"), f"{out}/statuses",
                      f"{out}/_checkpoint")
    return read_latest(spark, f"{out}/statuses", ["status_id"]).select("status_id", "first.*")


# Reference SQL (DuckDB), used by the tests: each running aggregate's final
# result equals the batch query over the whole table.

LIVE_HOURLY_SENTIMENT_COUNTS_SQL = report_plans.HOURLY_SENTIMENT_COUNTS_SQL
LIVE_HASHTAG_COUNTS_SQL = f"SELECT hashtag, freq FROM ({report_plans.HASHTAG_FREQUENCIES_SQL})"
LIVE_TERM_COUNTS_SQL = f"SELECT term, freq FROM ({report_plans.TERM_FREQUENCIES_SQL})"
LIVE_RUN_STATS_SQL = report_plans.RUN_STATS_SQL
LIVE_TOPIC_COUNTS_SQL = ingest_plans.TOPIC_MENTIONS_DAILY_SQL
LIVE_REJECT_COUNTS_SQL = f"""
SELECT coalesce({ingest_plans.MESSAGE_REASON_SQL}, 'valid') AS reason, count(*) AS n
FROM message_queue GROUP BY 1
"""
WINDOWED_HASHTAG_COUNTS_SQL = """
WITH h AS (SELECT epoch_us(status_time) // 1000000 AS s, lower(hashtag) AS hashtag
           FROM hashtags WHERE hashtag IS NOT NULL),
w AS (SELECT (s // 900) * 900 - k * 900 AS ws, hashtag FROM h, range(4) t(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, hashtag, count(*) AS n
FROM w GROUP BY 1, 2, 3
"""
STREAM_DEDUPE_STATUSES_SQL = (
    f"SELECT status_id, feed_offset, received_at, text FROM ({ingest_plans.DEDUPE_STATUS_DELIVERIES_SQL})")
