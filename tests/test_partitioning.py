"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

from moodwire.operators.batches import _counted_rows
from moodwire.operators import ingest as I


def _bag(df):
    return Counter(df.collect())


def test_rows_are_shuffled_before_they_are_counted(spark):
    rows = spark.createDataFrame([("a", "b", "c", "d")] * 3, "process_time string, status_time string, status string, sentiment string")
    counted = _counted_rows(rows)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert [r._m for r in counted.collect()] == [3]
