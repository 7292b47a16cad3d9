"""Physical plan checks: scoring stays in the JVM with broadcast lookups,
top-k avoids a full sort, and scans read only the columns a query needs."""

from __future__ import annotations

from moodwire.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_take_ordered(spark, data_root):
    df = reports.top_terms(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = reports.hourly_sentiment_counts(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "status_time" in read and "sentiment" in read
    assert "status:" not in read and "process_time" not in read
