"""Report edge cases, the analysis job's table writes, graph algorithms
against brute force, and approximate aggregates against exact counts. All
rows are made up for the tests unless read from TEST_DATA_DIR."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from moodwire.operators import graph as G
from moodwire.operators import reports as R
from moodwire.sources.tables import RESULT_SCHEMAS, RESULT_TABLES

UTC = dt.timezone.utc


def _ts(s: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(s, UTC).replace(tzinfo=None)


def _empty(spark, name):
    return spark.createDataFrame([], RESULT_SCHEMAS[name])


def test_empty_tables_give_zeros(spark):
    snap = R.dashboard_snapshot(*(_empty(spark, n) for n in RESULT_TABLES)).first()
    assert (snap.num_processed, snap.num_batch, snap.avg_time_window) == (0, 0, 0)
    assert (snap.positive, snap.negative, snap.neutral) == (0.0, 0.0, 0.0)
    assert snap.series == [] and snap.top_hashtags == [] and snap.top_terms == []


def test_batch_gaps_in_time_order(spark):
    b = spark.createDataFrame([(_ts(16), 1), (_ts(0), 1), (_ts(5), 1)], RESULT_SCHEMAS["batches"])
    gaps = sorted((r.process_time, r.gap_seconds) for r in R.batch_gaps(b).collect())
    assert [g for _, g in gaps] == [None, 5, 11]
    stats = R.run_stats(_empty(spark, "sentiments"), b).first()
    assert stats.avg_time_window == 8
    b2 = spark.createDataFrame([(_ts(0), 1), (_ts(5), 1), (_ts(11), 1)], RESULT_SCHEMAS["batches"])
    assert R.run_stats(_empty(spark, "sentiments"), b2).first().avg_time_window == 5


def test_batch_gaps_across_days(spark):
    day = 86400
    rows = [(_ts(day - 10), 1), (_ts(day + 20), 1), (_ts(day + 20), 1), (_ts(3 * day), 1)]
    b = spark.createDataFrame(rows, RESULT_SCHEMAS["batches"])
    gaps = Counter(r.gap_seconds for r in R.batch_gaps(b).collect())
    assert gaps == Counter([None, 0, 30, 2 * day - 20])


def test_top_hashtags_ties_by_name(spark):
    rows = [(_ts(0), _ts(0), t) for t in ["f", "e", "d", "c", "b", "a"]]
    h = spark.createDataFrame(rows, RESULT_SCHEMAS["hashtags"])
    top = R.top_k(h, "hashtag", 5).collect()
    assert [r.hashtag for r in top] == ["a", "b", "c", "d", "e"]
    assert all(abs(r.pct - 100 / 6) < 1e-9 for r in top)


def test_pivot_fills_every_missing_label(spark):
    rows = [(_ts(10), _ts(0), "x", "Positive"), (_ts(10), _ts(7200), "y", "negative"),
            (_ts(10), _ts(7300), "z", None), (_ts(10), _ts(7300), "z", "other")]
    s = spark.createDataFrame(rows, RESULT_SCHEMAS["sentiments"])
    piv = {r.hour_ms: (r.positive, r.negative, r.neutral) for r in R.hourly_sentiment_pivot(s).collect()}
    assert piv == {0: (1, 0, 0), 7_200_000: (0, 1, 0)}
    series = R.sentiment_series(s).collect()
    assert len(series) == 6 and sum(r.n for r in series) == 2


def _queue(spark, rows):
    return spark.createDataFrame(rows, "msg_offset bigint, enqueued_at timestamp, value string")


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("d", "c"), ("m", "n"), ("n", "o"), ("o", "m")]
    df = spark.createDataFrame(edges, "tag_a string, tag_b string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_a_long_chain_is_one_component(spark):
    rows = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)] + [("x", "x"), ("y", None)]
    df = spark.createDataFrame(rows, "tag_a string, tag_b string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert set(got) == {f"n{i:04d}" for i in range(301)} | {"x"}
    assert {v for k, v in got.items() if k != "x"} == {"n0000"} and got["x"] == "x"


def test_pagerank_refuses_unconverged_ranks(spark):
    df = spark.createDataFrame([("a", "b", 5), ("b", "c", 1), ("c", "d", 2)], "tag_a string, tag_b string, n long")
    with pytest.raises(RuntimeError, match="converged"):
        G.pagerank(df, max_iter=5)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("a", "c", 2), ("c", "d", 5), ("x", "y", 1)]
    df = spark.createDataFrame(edges, "tag_a string, tag_b string, n long")
    got = {r.node: r.rank for r in G.pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    adj = {n: {} for n in nodes}
    for a, b, w in edges:
        adj[a][b] = adj[a].get(b, 0) + w
        adj[b][a] = adj[b].get(a, 0) + w
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        rank = {v: 0.15 / len(nodes) + 0.85 * sum(rank[u] * adj[u][v] / sum(adj[u].values())
                                                   for u in nodes if v in adj[u]) for v in nodes}
    assert set(got) == set(nodes)
    assert all(abs(got[n] - rank[n]) < 1e-9 for n in nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
