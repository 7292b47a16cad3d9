"""The published report holds the snapshot in the layout of the dashboard page."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from moodwire.operators.reports import dashboard_snapshot
from moodwire.plans import reports
from moodwire.sources.tables import RESULT_SCHEMAS, RESULT_TABLES, replace_file


def layout(row):
    """The page's five parts, from a snapshot row."""
    series = {label: sorted([p.hour_ms, p.n] for p in row.series if p.sentiment == label) for label in ("positive", "negative", "neutral")}
    return [{c: row[c] for c in ("num_processed", "num_batch", "avg_time_window")}, {label: pytest.approx(row[label]) for label in series}, series,
            [[t.hashtag, t.freq, pytest.approx(t.pct)] for t in row.top_hashtags], [[t.term, t.freq, pytest.approx(t.pct)] for t in row.top_terms]]


def test_published_report(spark, data_root):
    tables = f"{data_root}/odd"
    rows = reports.publish_dashboard_json(spark, tables).collect()
    assert len(rows) == 1 and json.loads(rows[0].report) == layout(reports.dashboard_report(spark, tables).first())


def test_empty_tables_and_odd_names(spark):
    folder = tempfile.mkdtemp(prefix="moodwire-page-")
    empty = {n: spark.createDataFrame([], RESULT_SCHEMAS[n]) for n in RESULT_TABLES}
    reports.publish_report(dashboard_snapshot(*(empty[n] for n in ("sentiments", "hashtags", "terms", "batches"))), f"{folder}/page.json")
    with open(f"{folder}/page.json") as file:
        stats, shares, series, hashtags, terms = json.load(file)
    assert set(stats.values()) == set(shares.values()) == {0} and series == {"positive": [], "negative": [], "neutral": []} and hashtags == terms == []
    names = ['quote"s', "back\\slash", "é\n\t", "😀", "</script>"]  # made up to need escaping
    hashtags = spark.createDataFrame([(None, None, n) for n in names], RESULT_SCHEMAS["hashtags"])
    reports.publish_report(dashboard_snapshot(empty["sentiments"], hashtags, empty["terms"], empty["batches"]), f"{folder}/page.json")
    with open(f"{folder}/page.json") as file:
        assert sorted(t[0] for t in json.load(file)[3]) == sorted(names)
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == ["page.json"]


def test_a_file_is_replaced_whole(spark):
    path = tempfile.mkdtemp(prefix="moodwire-file-") + "/page.json"
    for text in ("first é", "", "x" * 100_000):
        replace_file(spark, path, text)
        with open(path) as file:
            assert file.read() == text
