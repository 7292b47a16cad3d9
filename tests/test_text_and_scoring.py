"""Golden cases for cleaning, hashtags, topics and lexicon scoring, built
from small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodwire.functions import text as T
from moodwire.operators import ingest as I

CLEAN_CASES = [
    ("RT @news_desk: Trump signs #TravelBan https://t.co/Ab1", "desk trump signs travelban", ["travelban"]),
    ("We're sure it isn't law &amp; order", "we sure it isn t law amp order", []),
    ("CAFÉ #Café #a_b #A_B", "caf caf a b a b", ["caf", "a_b", "a_b"]),
    ("wallhttps://t.co/x#frag next", "next", ["frag"]),
    ("@bobhttps://t.co/x", "t co x", []),
    ("cut https:/…", "cut https", []),
    ("one\ntwo\tthree 😀 #1#2", "one two three 1 2", ["1", "2"]),
    ("RT @realDonaldTrump", "", []),
]


def test_clean_text_and_hashtags(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEAN_CASES], "text string")
    out = df.select(T.clean_text(T.fold_case("text")).alias("clean"),
                    T.extract_hashtags(T.fold_case("text")).alias("tags")).collect()
    assert [(r.clean, r.tags) for r in out] == [(c[1], c[2]) for c in CLEAN_CASES]


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEAN_CASES], "text string")
    once = df.select(T.clean_text(T.fold_case("text")).alias("c"))
    twice = once.select(T.clean_text("c").alias("c"))
    assert once.collect() == twice.collect()


def test_fold_case_only_ascii(spark):
    r = spark.createDataFrame([("CAFÉ Ünïcode ABC",)], "t string").select(T.fold_case("t").alias("f")).first()
    assert r.f == "cafÉ Ünïcode abc"


TOPIC_CASES = [
    ("Trump travel ban, travel ban", ["travel ban"]),
    ("TRUMP #MuslimBan", ["muslim", "muslimban"]),
    ("trumpet for refugees", ["refugee"]),
    ("Trump budget", []),
]


def test_topic_matching(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOPIC_CASES], "text string")
    got = [r.p for r in df.select(T.matching_phrases(F.lower("text")).alias("p")).collect()]
    assert got == [p for _, p in TOPIC_CASES]


# Invented lexicon weights for the tests.
LEXICON = [("good", 2.0), ("great", 3.0), ("love", 3.0), ("win", 2.5), ("bad", -2.5),
           ("awful", -2.0), ("hate", -3.0), ("ban", -2.5)]
MODIFIERS = [("very", "booster"), ("not", "negator")]
SCORE_CASES = [
    ("good plan", 0.0, 0.25, 0.75, 0.4588, "Positive"),
    ("not good", 0.713, 0.287, 0.0, -0.357, "Negative"),
    ("very good", 0.0, 0.233, 0.767, 0.5095, "Positive"),
    ("good but awful", 0.571, 0.143, 0.286, -0.4588, "Negative"),
    ("the plan is good", 0.0, 0.5, 0.5, 0.4588, "Neutral"),
    ("this new plan is good", 0.0, 0.571, 0.429, 0.4588, "Neutral"),
    ("good awful", 0.5, 0.0, 0.5, 0.0, "Negative"),
    ("", 0.0, 0.0, 0.0, 0.0, "Negative"),
]


# Made-up status lines and queue values, including broken ones.
STATUS_LINES = [
    (0, '{"id": 1, "text": "Trump signs #TravelBan", "timestamp_ms": "1485600000999", "lang": "en"}', None),
    (1, '{"limit": {"track": 3}}', "limit"),
    (2, '{"delete": {"status": {"id": 5}}}', "delete"),
    (3, '{"id": 2, "text": "abc', "malformed"),
    (4, None, "null"),
    (5, '{"id": 3, "timestamp_ms": "1"}', "no_text"),
    (6, '{"id": 4, "text": null, "timestamp_ms": "1"}', "no_text"),
    (7, '{"id": 5, "text": "x", "timestamp_ms": "12a"}', "bad_timestamp"),
    (8, '{"id": 6, "text": "x", "timestamp_ms": 1485600000999}', None),
    (9, '[1, 2]', "malformed"),
    (10, '{"id": 7, "text": 5, "timestamp_ms": "1"}', "no_text"),
]


def test_status_reasons(spark):
    df = spark.createDataFrame([(o, None, v) for o, v, _ in STATUS_LINES],
                               "feed_offset bigint, received_at timestamp, value string")
    got = {r.feed_offset: r.reason for r in I.parse_status_lines(df).collect()}
    assert got == {o: r for o, _, r in STATUS_LINES}


MESSAGES = [
    (0, '["1485600000999", "Trump signs #TravelBan"]', None),
    (1, "oops", "not_json"),
    (2, '["1"]', "wrong_length"),
    (3, '["x", "text"]', "bad_timestamp"),
    (4, '[1485600000999, "numeric first"]', None),
    (5, '["1", null]', "bad_text"),
    (6, '["1", "a", 3]', "wrong_length"),
    (7, None, "null"),
    (8, '{"a": 1}', "not_array"),
    (9, '["1", ""]', None),
    (10, '["1", "caf\\u00e9"]', None),
]


def test_message_reasons_and_decoding(spark):
    df = spark.createDataFrame([(o, None, v) for o, v, _ in MESSAGES],
                               "msg_offset bigint, enqueued_at timestamp, value string")
    parsed = {r.msg_offset: r for r in I.parse_message_values(df).collect()}
    assert {o: r.reason for o, r in parsed.items()} == {o: r for o, _, r in MESSAGES}
    assert parsed[0].timestamp_ms == 1485600000999
    assert parsed[0].status_time.isoformat() == "2017-01-28T10:40:00"
    assert parsed[10].text == "café"


def test_message_round_trip(spark):
    df = spark.createDataFrame([("1485600000999", 'He said "hi" \\ \t😀 café')], "ts string, text string")
    enc = df.select(I.encode_message("ts", "text").alias("value"), F.lit(0).cast("bigint").alias("msg_offset"),
                    F.lit(None).cast("timestamp").alias("enqueued_at"))
    back = I.parse_message_values(enc).first()
    assert back.reason is None and back.text == 'He said "hi" \\ \t😀 café'
    assert back.timestamp_ms == 1485600000999
