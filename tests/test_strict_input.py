"""Strictness of JSON input, out-of-range times, and writes that must neither
lose nor keep the wrong rows. All lines and messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from moodwire.operators import ingest as I
from moodwire.plans.ingest import daily_topic_counts
from moodwire.sources.tables import read_result, replace_batches, write_rejects

STATUS = '{"id": 1, "text": "trump card", "timestamp_ms": "%s", "lang": "en"}'
GOOD = STATUS % 1772409600000


@pytest.mark.parametrize("value, reason", [
    (GOOD, None), (f"  {GOOD}\n", None), (GOOD + " tail", "malformed"), (GOOD + GOOD, "malformed"), (GOOD + "]", "malformed"),
    (GOOD + "," + GOOD, "malformed"), (GOOD.replace('"', "'"), "malformed"), ("[]", "malformed"), ("5", "malformed"), ("", "malformed"),
    (GOOD[:-1], "malformed"), (None, "null"), (STATUS % "1\\n", "bad_timestamp"), (STATUS % ("9" * 18), None), (STATUS % ("9" * 20), None),
    (GOOD.replace('"id": 1', '"id": NaN'), "malformed"), (GOOD.replace('"id": 1', '"id": -Infinity'), "malformed"),
    *((GOOD.replace('"1772409600000"', number), reason) for number, reason in (
        ("9" * 18, None), ("9" * 20, None), ("9" * 50, None), ("1.5", "bad_timestamp"), ("1e30", "bad_timestamp"), ("true", "bad_timestamp")))])
def test_status_lines(spark, value, reason):
    row = I.parse_status_lines(spark.createDataFrame([(value,)], "value string")).first()
    assert row.reason == reason
    assert (row.status_time is not None) == (reason is None and "999" not in value)


@pytest.mark.parametrize("value, reason", [
    ('["1", "a"]', None), ('["1","a"] tail', "not_json"), ('["1","a"]]', "not_json"), ('["1","a"]["2","b"]', "not_json"),
    ('["1","a"],["2","b"]', "not_json"), ("['1','a']", "not_json"), ("oops", "not_json"), ("5", "not_array"), ('["1"]', "wrong_length"),
    ('["1\\n","a"]', "bad_timestamp"), ('["1",null]', "bad_text"), (None, "null"), (f'["{"9" * 18}","a"]', None), (f'["{"9" * 20}","a"]', None),
    (f'[{"9" * 20},"a"]', None), (f'[ {"9" * 50} ,"a"]', None), ('[NaN,"a"]', "not_json"), ('[1.5,"a"]', "bad_timestamp"), ('[1e30,"a"]', "bad_timestamp")])
def test_messages(spark, value, reason):
    assert I.parse_message_values(spark.createDataFrame([(value,)], "value string")).first().reason == reason


def test_long_integers_and_digits_are_alike(spark):
    digits = "9" * 40
    lines = spark.createDataFrame([(GOOD.replace('"1772409600000"', t),) for t in (digits, f'"{digits}"')], "value string")
    assert [(r.timestamp_ms, r.status_time) for r in I.parse_status_lines(lines).collect()] == [(digits, None)] * 2
    queue = spark.createDataFrame([(f'[{t},"a"]',) for t in (digits, f'"{digits}"')], "value string")
    assert [(r.timestamp_ms, r.reason) for r in I.parse_message_values(queue).collect()] == [(None, None)] * 2


def test_impossible_times_do_not_fail_a_count(spark):
    rows = spark.createDataFrame([(1, "t", "9" * n, 1) for n in (13, 18, 20)], "feed_offset long, topic string, timestamp_ms string, status_id long")
    assert sum(r.lines for r in daily_topic_counts(rows).collect()) == 3


def test_a_batch_without_rows_loses_its_old_ones(spark):
    target, day = tempfile.mkdtemp(prefix="moodwire-batches-"), dt.datetime(2026, 3, 2, 12)
    times = [day, day + dt.timedelta(seconds=5), day + dt.timedelta(days=1)]
    tags = spark.createDataFrame([(t, t, "x") for t in times], "process_time timestamp, status_time timestamp, hashtag string")
    replace_batches(spark, tags, target, "hashtags")
    rerun = tags.where(tags.process_time != times[1]).select("process_time")
    replace_batches(spark, tags.limit(0), target, "hashtags", rerun)
    assert [r.process_time for r in read_result(spark, target, "hashtags").collect()] == [times[1]]


def test_rejects_of_all_inputs_are_kept(spark):
    path = tempfile.mkdtemp(prefix="moodwire-rejects-") + "/rejects"
    first, second = (spark.createDataFrame([(i, "null", None), (i + 1, "bad_text", "x")], "msg_offset long, reason string, value string") for i in (1, 10))
    for rejects in (first, second, first):
        write_rejects(rejects, path)
    assert sorted(r.msg_offset for r in spark.read.parquet(path).collect()) == [1, 2, 10, 11]
