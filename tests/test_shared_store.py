"""Jobs that share result tables: the live chain, backfill beside a stream,
repair, the database, and the purge of deleted statuses. The word sets of the
copy search and the status lines of the purge are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest

from moodwire.operators.copies import _possible_pairs, similar_statuses
from moodwire.plans import  ingest
from moodwire.sources.feed import STATUS_FEED_SCHEMA
from moodwire.sources.tables import  replace_batches
from moodwire.streaming import live
from tests.compare import duck

BATCH_DEPENDENT = ("num_batch", "avg_time_window")


def _content(report):
    return report.drop(*BATCH_DEPENDENT).collect()


def _reference(tables, sql):
    return duck(tables).execute(f"SELECT * EXCLUDE ({', '.join(BATCH_DEPENDENT)}) FROM ({sql})").fetchall()


def test_purge_removes_every_line_of_a_deleted_status(spark):
    at = dt.datetime(2026, 3, 1)
    status = {"id": 7, "text": "hello", "timestamp_ms": "1"}
    values = [json.dumps(status), json.dumps({"delete": {"status": {"id": 7}}}), json.dumps(status),
              json.dumps({"id": 7}), json.dumps({"id": 8}), None, "{broken", json.dumps({"delete": {"status": {"id": 9}}}),
              json.dumps({"delete": 7}), json.dumps({"delete": {"status": {"id": "8"}}})]
    feed = spark.createDataFrame([(i, at + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], STATUS_FEED_SCHEMA)
    out = tempfile.mkdtemp(prefix="moodwire-purge-") + "/out"
    rejected = ingest.I.rejected_statuses(ingest.I.parse_status_lines(feed))
    report = ingest.purge_statuses(spark, feed, rejected, out)
    assert {(r.status_id, r.notified_at.second, r.lines_removed) for r in report.collect()} == {(7, 1, 3), (9, 7, 0)}
    left = spark.read.parquet(f"{out}/status_feed")
    assert left.columns == feed.columns
    assert {r.feed_offset for r in left.collect()} == {1, 4, 5, 6, 7, 8, 9}
    assert {r.feed_offset for r in spark.read.parquet(f"{out}/rejected_statuses").collect()} == {1, 4, 5, 6, 7, 8, 9}


def test_similar_statuses_equal_brute_force(spark):
    rng = random.Random(5)
    base = [rng.sample("abcdefghijklmnopqrst", rng.randint(3, 12)) for _ in range(25)]
    rows = []
    for i in range(300):
        words = set(rng.choice(base))
        if rng.random() < 0.5:
            words ^= set(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 2)))
        rows.append((i, rng.randint(1, 12), sorted(words, key=lambda _: rng.random())))
    want = {}
    for i, u, w in rows:
        twins = [(j, v) for j, v, x in rows if v != u and min(len(w), len(x)) >= 4
                 and 10 * len({*w} & {*x}) >= 7 * len({*w} | {*x})]
        if twins:
            want[i] = (len(twins), len({v for _, v in twins}), min(i, *(j for j, _ in twins)))
    got = similar_statuses(spark.createDataFrame(rows, "status_id bigint, user_id bigint, words array<string>"))
    assert {r.status_id: (r.copies, r.authors, r.first_id) for r in got.collect()} == want


def test_similar_statuses_of_all_lengths_equal_brute_force(spark):
    rng = random.Random(6)
    rows = []
    for size in (4, 5, 23, 25, 34, 190, 205, 280):
        base = [f"w{n}" for n in rng.sample(range(600), size)]
        for share in (1.0, 0.97, 0.85, 0.8, 0.72, 0.7, 0.6):
            kept = rng.sample(base, max(4, round(size * share)))
            rows.append((len(rows), len(rows), kept + [f"x{len(rows)}"] * rng.randint(0, 1)))
    want = {i: n for i, _, w in rows if (n := sum(
        i != j and 10 * len({*w} & {*x}) >= 7 * len({*w} | {*x}) for j, _, x in rows))}
    got = similar_statuses(spark.createDataFrame(rows, "status_id bigint, user_id bigint, words array<string>"))
    assert {r.status_id: r.copies for r in got.collect()} == want


def test_few_statuses_are_compared_when_all_words_are_frequent(spark):
    rng = random.Random(7)
    sets = [(i, 10, rng.sample(range(60), 10)) for i in range(1000)]
    groups = spark.createDataFrame([(i, n, [f"{w:02}" for w in sorted(words)]) for i, n, words in sets],
                                   "group bigint, size int, words array<string>")
    assert _possible_pairs(groups, 70).count() < 1000 * 999 / 2 * 0.01
