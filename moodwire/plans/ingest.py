"""Ingest queries and the standalone ingest job.

Each query takes a SparkSession and a folder of input tables and returns a
DataFrame; the job `run_ingest` reads landed status lines, writes the matched
messages as JSON-array text lines and the rejected lines to their own table.

    python -m moodwire.plans.ingest --feed <path> --out <folder> [--format parquet|text]
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import config
from moodwire.functions.timefn import possible_ms, seconds_between, status_time, utc_day
from moodwire.operators import ingest as I
from moodwire.sources.feed import input_name, read_status_lines, write_messages
from moodwire.sources.tables import read_table, spread, work_dir, write_rejects


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "status_feed"))


def _parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parse_status_lines(_feed(spark, tables_dir))


def parse_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns of every line that parses as a JSON object."""
    return I.parse_statuses(_feed(spark, tables_dir))


def quarantine_bad_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that is not a usable status, with its first reason."""
    return I.rejected_statuses(_parsed_feed(spark, tables_dir))


def track_filter(spark: SparkSession, tables_dir: str,
                 languages: Iterable[str] = config.DEFAULT_LANGUAGES,
                 track: Iterable[str] = config.DEFAULT_TRACK) -> DataFrame:
    """Usable statuses in a tracked language mentioning a tracked word."""
    usable = I.usable_statuses(_parsed_feed(spark, tables_dir))
    return I.track_filter(usable, languages, track).select(
        "feed_offset", "status_id", "timestamp_ms", "text")


def _tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.track_filter(I.usable_statuses(_parsed_feed(spark, tables_dir)))


def match_any_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked statuses with the list of topic phrases each mentions."""
    return I.match_topics(_tracked(spark, tables_dir)).select(
        "feed_offset", "status_id", "topics", F.size("topics").cast("int").alias("n_topics"))


def ingest_status_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-matched messages of the landed feed, one per status and phrase."""
    return ingest_messages(_feed(spark, tables_dir))


def ingest_messages(lines: DataFrame, languages: Iterable[str] = config.DEFAULT_LANGUAGES,
                    track: Iterable[str] = config.DEFAULT_TRACK,
                    topics: Iterable[str] = config.TOPIC_PHRASES) -> DataFrame:
    """Lines to messages: parse, keep usable tracked statuses, one row per
    matched phrase with its JSON-array payload."""
    parsed = I.parse_status_lines(lines)
    tracked = I.track_filter(I.usable_statuses(parsed), languages, track)
    return I.status_messages(tracked, topics).select(
        "feed_offset", "topic", "timestamp_ms", "text", "value")


def topic_mentions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and topic: lines, and distinct status ids (a line
    without an integer id counts as its own status)."""
    msgs = I.status_messages(_tracked(spark, tables_dir))
    return daily_topic_counts(msgs)


def daily_topic_counts(msgs: DataFrame) -> DataFrame:
    day = utc_day(status_time("timestamp_ms"))
    # Lines without an id get a key no id can take, so that each counts as a
    # distinct status.
    key = F.coalesce(F.col("status_id").cast("string"),
                     F.concat(F.lit("line:"), F.col("feed_offset").cast("string")))
    per_status = msgs.groupBy(day.alias("day"), "topic", key.alias("_k")).agg(
        F.count(F.lit(1)).alias("_lines"))
    return per_status.groupBy("day", "topic").agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("statuses"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid queued messages with typed event time and text."""
    return I.decode_messages(I.parse_message_values(spread(read_table(spark, tables_dir, "message_queue"))))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued messages that cannot be analysed, with the first reason."""
    return I.rejected_messages(I.parse_message_values(spread(read_table(spark, tables_dir, "message_queue"))))


def dedupe_status_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per status id: its first delivery and the number of copies."""
    usable = I.usable_statuses(_parsed_feed(spark, tables_dir)).where(F.col("status_id").isNotNull())
    return first_deliveries(usable)


def first_deliveries(usable: DataFrame) -> DataFrame:
    """Keep the smallest-offset delivery of each id and count the copies.

    A min over a struct led by feed_offset picks the first delivery in one
    hash aggregation with a partial step, so an id delivered many times is
    combined before the shuffle."""
    agg = usable.groupBy("status_id").agg(
        F.min(F.struct("feed_offset", "received_at", "text")).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("status_id", F.col("_first.feed_offset").alias("feed_offset"),
                      F.col("_first.received_at").alias("received_at"), "copies",
                      F.col("_first.text").alias("text"))


def feed_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: lines, usable, English, tracked and rejects by kind."""
    parsed = _parsed_feed(spark, tables_dir)
    r = F.col("reason")
    usable = r.isNull()
    english = usable & (F.col("lang") == "en")
    tracked = usable & I.is_tracked()
    return parsed.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(usable).alias("usable"),
        F.count_if(F.coalesce(english, F.lit(False))).alias("english"),
        F.count_if(F.coalesce(tracked, F.lit(False))).alias("tracked"),
        F.count_if(r.isin("null", "malformed")).alias("null_or_malformed"),
        F.count_if(r.isin("limit", "delete")).alias("notices"),
        F.count_if(r == "no_text").alias("no_text"),
        F.count_if(r == "bad_timestamp").alias("bad_timestamp"))


def arrival_lateness_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: how late usable statuses landed."""
    usable = I.usable_statuses(_parsed_feed(spark, tables_dir))
    ms = possible_ms("timestamp_ms")
    event = F.timestamp_millis(ms)
    late = seconds_between(F.col("received_at"), event)
    with_late = usable.where(ms.isNotNull()).select(
        utc_day(event).alias("day"), late.alias("_late"))
    return with_late.groupBy("day").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("_late") > 3600).alias("late_1h"),
        F.count_if(F.col("_late") > 86400).alias("late_1d"),
        F.max("_late").alias("max_lateness_s"),
        F.count_if(F.col("_late") < 0).alias("early"))


def purge_statuses(spark: SparkSession, feed: DataFrame, quarantine: DataFrame, out: str) -> DataFrame:
    """Write the feed and the quarantine of rejected lines without the statuses
    that delete notices name, to `out/status_feed` and `out/rejected_statuses`,
    and return the report of removed statuses, stored in `out/deleted_statuses`."""
    I.deleted_statuses(I.parse_status_lines(feed)).write.parquet(f"{out}/deleted_statuses")
    deleted = spark.read.parquet(f"{out}/deleted_statuses")
    I.without_statuses(feed, deleted).write.parquet(f"{out}/status_feed")
    write_rejects(I.without_statuses(quarantine, deleted), f"{out}/rejected_statuses")
    return deleted


def purge_deleted_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Honour the feed's delete notices: one row per deleted status."""
    feed = _feed(spark, tables_dir)
    return purge_statuses(spark, feed, I.rejected_statuses(I.parse_status_lines(feed)), work_dir(spark, "purge"))


def run_ingest(spark: SparkSession, feed_path: str, out_dir: str, *, fmt: str = "parquet",
               languages: Iterable[str] = config.DEFAULT_LANGUAGES,
               track: Iterable[str] = config.DEFAULT_TRACK,
               topics: Iterable[str] = config.TOPIC_PHRASES, queue_fmt: str = "text",
               options: dict[str, str] | None = None) -> dict[str, str]:
    """Standalone ingest: landed lines in, a queue of messages and a quarantine
    table out. Returns the output paths.

    Each input has its own part of both, so runs over further inputs add to them, and
    repeating a run, also one that stopped halfway, replaces what it wrote. A line is
    known by its input and its place there; equal lines all count. `options` are
    those of the reader. With `queue_fmt` "parquet", messages keep their topic, place and time."""
    source = input_name(feed_path)
    parsed = I.parse_status_lines(read_status_lines(spark, feed_path, fmt, options=options)).persist(StorageLevel.DISK_ONLY)
    tracked = I.track_filter(I.usable_statuses(parsed), languages, track)
    messages = I.status_messages(tracked, topics).select(
        F.col("feed_offset").alias("msg_offset"), F.col("received_at").alias("enqueued_at"), "topic", "value")
    out = {"messages": f"{out_dir}/messages", "rejects": f"{out_dir}/rejects"}
    try:
        write_rejects(I.rejected_statuses(parsed), out["rejects"], source)
        write_messages(messages, out["messages"], queue_fmt, source=source)
    finally:
        parsed.unpersist()
    return out


def _main() -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--feed", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--languages", default=",".join(config.DEFAULT_LANGUAGES))
    ap.add_argument("--track", default=",".join(config.DEFAULT_TRACK))
    ap.add_argument("--topics", default=",".join(config.TOPIC_PHRASES))
    a = ap.parse_args()
    spark = SparkSession.builder.appName("moodwire-ingest").getOrCreate()
    print(run_ingest(spark, a.feed, a.out, fmt=a.format, languages=a.languages.split(","),
                     track=a.track.split(","), topics=a.topics.split(",")))


if __name__ == "__main__":
    _main()



# Reference SQL (DuckDB) for the message validation above, used by the tests.
MESSAGE_REASON_SQL = """
CASE WHEN value IS NULL THEN 'null'
     WHEN NOT json_valid(value) THEN 'not_json'
     WHEN json_type(value) <> 'ARRAY' THEN 'not_array'
     WHEN json_array_length(value) <> 2 THEN 'wrong_length'
     WHEN NOT (json_type(value, '$[0]') IN ('BIGINT', 'UBIGINT')
               OR (json_type(value, '$[0]') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(value, '$[0]'), '[0-9]+'))) THEN 'bad_timestamp'
     WHEN json_type(value, '$[1]') IS DISTINCT FROM 'VARCHAR' THEN 'bad_text'
END
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT msg_offset, enqueued_at, reason, value
FROM (SELECT *, {MESSAGE_REASON_SQL} AS reason FROM message_queue) WHERE reason IS NOT NULL
"""

DECODE_MESSAGES_SQL = f"""
SELECT msg_offset, enqueued_at, CAST(json_extract_string(value, '$[0]') AS BIGINT) AS timestamp_ms,
       to_timestamp(CAST(json_extract_string(value, '$[0]') AS BIGINT) // 1000) AS status_time,
       json_extract_string(value, '$[1]') AS text
FROM (SELECT *, {MESSAGE_REASON_SQL} AS reason FROM message_queue) WHERE reason IS NULL
"""

STATUS_REASON_SQL = """
CASE WHEN value IS NULL THEN 'null'
     WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
     WHEN json_exists(value, '$.limit') THEN 'limit'
     WHEN json_exists(value, '$.delete') THEN 'delete'
     WHEN json_type(value, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'no_text'
     WHEN NOT coalesce(json_type(value, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
               OR (json_type(value, '$.timestamp_ms') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(value, '$.timestamp_ms'), '[0-9]+')), false)
          THEN 'bad_timestamp'
END
"""

QUARANTINE_BAD_STATUSES_SQL = f"""
SELECT feed_offset, received_at, reason, value
FROM (SELECT *, {STATUS_REASON_SQL} AS reason FROM status_feed) WHERE reason IS NOT NULL
"""

TRACK_FILTER_SQL = f"""
SELECT feed_offset,
       CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END AS status_id,
       json_extract_string(value, '$.timestamp_ms') AS timestamp_ms,
       json_extract_string(value, '$.text') AS text
FROM (SELECT *, {STATUS_REASON_SQL} AS reason FROM status_feed)
WHERE reason IS NULL AND json_type(value, '$.lang') = 'VARCHAR' AND json_extract_string(value, '$.lang') = 'en'
  AND contains(lower(json_extract_string(value, '$.text')), 'trump')
"""

_INT_TYPES = "('BIGINT', 'UBIGINT')"
# status_feed with unparsable values nulled, so extraction never sees them.
_SAFE_FEED = ("(SELECT feed_offset, received_at, CASE WHEN json_valid(value) THEN value END AS value "
              "FROM status_feed)")


def _json_int(path: str) -> str:
    return (f"CASE WHEN json_type(value, '{path}') IN {_INT_TYPES} "
            f"THEN TRY_CAST(json_extract_string(value, '{path}') AS BIGINT) END")


_TS_DIGITS = """CASE WHEN json_type(value, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
                 OR (json_type(value, '$.timestamp_ms') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(value, '$.timestamp_ms'), '[0-9]+'))
            THEN json_extract_string(value, '$.timestamp_ms') END"""

PARSE_STATUSES_SQL = f"""
SELECT feed_offset, received_at, {_json_int('$.id')} AS status_id,
       CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text,
       {_TS_DIGITS} AS timestamp_ms,
       to_timestamp(TRY_CAST({_TS_DIGITS} AS BIGINT) // 1000) AS status_time,
       json_extract_string(value, '$.lang') AS lang,
       {_json_int('$.user.id')} AS user_id
FROM {_SAFE_FEED} WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'
"""


def _topics_list() -> str:
    return "[" + ", ".join(f"'{p}'" for p in config.TOPIC_PHRASES) + "]"


MATCH_ANY_TOPIC_SQL = f"""
WITH t AS ({TRACK_FILTER_SQL}),
m AS (SELECT feed_offset, status_id, list_filter({_topics_list()}, lambda p: contains(lower(text), p)) AS topics FROM t)
SELECT feed_offset, status_id, topics, CAST(len(topics) AS INTEGER) AS n_topics FROM m WHERE len(topics) > 0
"""

TOPIC_MENTIONS_DAILY_SQL = f"""
WITH m AS ({MATCH_ANY_TOPIC_SQL}),
t AS (SELECT feed_offset, status_id, timestamp_ms FROM ({TRACK_FILTER_SQL})),
e AS (SELECT m.feed_offset, m.status_id, unnest(m.topics) AS topic, t.timestamp_ms
      FROM m JOIN t USING (feed_offset))
SELECT DATE '1970-01-01' + CAST((CAST(timestamp_ms AS BIGINT) // 1000) // 86400 AS INTEGER) AS day, topic,
       count(*) AS lines,
       count(DISTINCT coalesce(CAST(status_id AS VARCHAR), 'line:' || CAST(feed_offset AS VARCHAR))) AS statuses
FROM e GROUP BY 1, 2
"""

FEED_QUALITY_DAILY_SQL = f"""
WITH r AS (SELECT *, {STATUS_REASON_SQL} AS reason FROM {_SAFE_FEED})
SELECT DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS day,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) FILTER (WHERE reason IS NULL AND json_extract_string(value, '$.lang') = 'en') AS english,
       count(*) FILTER (WHERE reason IS NULL AND json_extract_string(value, '$.lang') = 'en'
                        AND contains(lower(json_extract_string(value, '$.text')), 'trump')) AS tracked,
       count(*) FILTER (WHERE reason IN ('null', 'malformed')) AS null_or_malformed,
       count(*) FILTER (WHERE reason IN ('limit', 'delete')) AS notices,
       count(*) FILTER (WHERE reason = 'no_text') AS no_text,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp
FROM r GROUP BY 1
"""

ARRIVAL_LATENESS_DAILY_SQL = f"""
WITH u AS (SELECT received_at, TRY_CAST(json_extract_string(value, '$.timestamp_ms') AS BIGINT) AS ms
           FROM {_SAFE_FEED} WHERE ({STATUS_REASON_SQL}) IS NULL),
l AS (SELECT DATE '1970-01-01' + CAST((ms // 1000) // 86400 AS INTEGER) AS day,
             CAST(trunc((epoch_us(received_at) - ms * 1000) / 1000000.0) AS BIGINT) AS late
      FROM u WHERE ms IS NOT NULL)
SELECT day, count(*) AS statuses, count(*) FILTER (WHERE late > 3600) AS late_1h,
       count(*) FILTER (WHERE late > 86400) AS late_1d, max(late) AS max_lateness_s,
       count(*) FILTER (WHERE late < 0) AS early
FROM l GROUP BY 1
"""

PURGE_DELETED_STATUSES_SQL = f"""
WITH l AS (SELECT received_at, {_json_int('$.id')} AS id, {_json_int('$.delete.status.id')} AS deleted
           FROM {_SAFE_FEED} WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'),
d AS (SELECT deleted AS status_id, min(received_at) AS notified_at FROM l WHERE deleted IS NOT NULL GROUP BY 1)
SELECT status_id, notified_at, count(l.id) AS lines_removed FROM d LEFT JOIN l ON l.id = d.status_id GROUP BY 1, 2
"""

DEDUPE_STATUS_DELIVERIES_SQL = f"""
WITH u AS (SELECT feed_offset, received_at, {_json_int('$.id')} AS status_id,
                  json_extract_string(value, '$.text') AS text
           FROM {_SAFE_FEED} WHERE ({STATUS_REASON_SQL}) IS NULL)
SELECT status_id, min(feed_offset) AS feed_offset, arg_min(received_at, feed_offset) AS received_at,
       count(*) AS copies, arg_min(text, feed_offset) AS text
FROM u WHERE status_id IS NOT NULL GROUP BY 1
"""

INGEST_STATUS_FEED_SQL = f"""
WITH m AS ({MATCH_ANY_TOPIC_SQL}),
t AS (SELECT feed_offset, timestamp_ms, text FROM ({TRACK_FILTER_SQL})),
e AS (SELECT feed_offset, unnest(topics) AS topic FROM m)
SELECT e.feed_offset, e.topic, t.timestamp_ms, t.text FROM e JOIN t USING (feed_offset)
"""
