"""Live top lists keep their error and their size within bounds."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from moodwire.plans.reports import hashtag_frequencies, term_frequencies
from moodwire.streaming import toplists as L


def test_summary_over_restarts(spark):
    """Made-up names, many of them rare, in files that arrive one after the other."""
    rng = random.Random(1)
    root, counters = tempfile.mkdtemp(prefix="moodwire-top-"), 50
    exact = Counter()
    schema = "hashtag string, term string"
    for step in range(4):
        rows = [(rng.choice(["A", "b", "c", "dd", "e", f"rare{rng.randrange(10_000)}", None]), rng.choice(["x", "Y", f"t{rng.randrange(9000)}"]))
                for _ in range(3000)]
        exact.update(("hashtag", h.lower()) for h, _ in rows if h)
        exact.update(("term", t.lower()) for _, t in rows)
        spark.createDataFrame(rows, schema).coalesce(2).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/in")
        # Each step starts the stream anew from its checkpoint.
        L.run_top_lists(stream.select("hashtag"), stream.select("term"), f"{root}/top", f"{root}/checkpoint", counters=counters)
        got = L.read_top_lists(spark, f"{root}/top").collect()
        assert len(got) == 10
        for kind in ("hashtag", "term"):
            bound = sum(n for (k, _), n in exact.items() if k == kind) / counters
            listed = {r.name: r.freq for r in got if r.kind == kind}
            assert all(0 <= exact[kind, name] - freq <= bound for name, freq in listed.items())
            left_out = max(n for (k, name), n in exact.items() if k == kind and name not in listed)
            assert left_out <= min(exact[kind, name] for name in listed) + 2 * bound
        assert spark.read.parquet(f"{root}/top").count() <= 2 * 2 * (counters + 1)


def test_a_repeated_micro_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="moodwire-top-") + "/top"
    batches = [spark.createDataFrame([("term", n) for n in names], "kind string, name string") for names in ("aab", "bbb", "ca")]
    for batch in (0, 0, 1, 1, 2, 2):
        L.update_summary(batches[batch], path, batch)
    assert [(r.name, r.freq) for r in L.read_top_lists(spark, path).orderBy("rank").collect()] == [("b", 4), ("a", 3), ("c", 1)]


def test_live_top_lists(spark, data_root):
    tables = f"{data_root}/odd"
    got = L.live_top_lists(spark, tables).collect()
    for kind, frequencies in (("hashtag", hashtag_frequencies), ("term", term_frequencies)):
        want = frequencies(spark, tables).orderBy(F.desc("freq"), kind).limit(5).collect()
        assert sorted((r.rank, r.name, r.freq) for r in got if r.kind == kind) == [(i + 1, r[kind], r.freq) for i, r in enumerate(want)]
