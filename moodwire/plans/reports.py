"""Dashboard report queries over the stored result tables, and the
standalone snapshot job.

    python -m moodwire.plans.reports --store <folder that the analysis writes to> [--page <JSON file>]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import reports as R
from moodwire.sources.tables import read_result, read_table, replace_file, work_dir


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def hourly_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_sentiment_counts(_t(spark, tables_dir, "sentiments"))


def hourly_sentiment_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_sentiment_pivot(_t(spark, tables_dir, "sentiments"))


def sentiment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_series(_t(spark, tables_dir, "sentiments"))


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_counts(_t(spark, tables_dir, "sentiments"))


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_shares(_t(spark, tables_dir, "sentiments"))


def hashtag_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.frequencies(_t(spark, tables_dir, "hashtags"), "hashtag")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.frequencies(_t(spark, tables_dir, "terms"), "term")


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_k(_t(spark, tables_dir, "hashtags"), "hashtag", k)


def top_terms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_k(_t(spark, tables_dir, "terms"), "term", k)


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_stats(_t(spark, tables_dir, "sentiments"), _t(spark, tables_dir, "batches"))


def batch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.batch_gaps(_t(spark, tables_dir, "batches"))


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row dashboard snapshot of the four stored tables."""
    return R.dashboard_snapshot(*(_t(spark, tables_dir, n)
                                  for n in ("sentiments", "hashtags", "terms", "batches")))


def store_report(spark: SparkSession, target: str) -> DataFrame:
    """The same snapshot of a store that the batch or stream analysis fills."""
    return R.dashboard_snapshot(*(read_result(spark, target, n)
                                  for n in ("sentiments", "hashtags", "terms", "batches")))


def publish_report(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot to a JSON file that the dashboard page can fetch. The
    previous report stays in place until the new one is complete."""
    replace_file(snapshot.sparkSession, path, snapshot.select(R.page_report(snapshot)).first()[0])


def publish_dashboard_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published report of the stored tables, as read back from its file."""
    path = f"{work_dir(spark, 'published')}/report.json"
    publish_report(dashboard_report(spark, tables_dir), path)
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "report")


def _main() -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--store", required=True)
    ap.add_argument("--page", help="file to publish the report in, in the layout of the dashboard page")
    a = ap.parse_args()
    spark = SparkSession.builder.appName("moodwire-report").getOrCreate()
    snap = store_report(spark, a.store)
    if a.page:
        publish_report(snap, a.page)
        return
    print(snap.select(R.to_json_report(snap).alias("report")).first()["report"])


if __name__ == "__main__":
    _main()


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the queries above. Times are handled as epoch
# microseconds so the results do not depend on the session time zone.

_LABELLED = "(SELECT *, lower(sentiment) AS label FROM sentiments WHERE lower(sentiment) IN ('positive', 'negative', 'neutral'))"

HOURLY_SENTIMENT_COUNTS_SQL = f"""
SELECT (epoch_us(status_time) // 3600000000) * 3600000 AS hour_ms, label AS sentiment, count(*) AS n
FROM {_LABELLED} GROUP BY 1, 2
"""

HOURLY_SENTIMENT_PIVOT_SQL = f"""
SELECT (epoch_us(status_time) // 3600000000) * 3600000 AS hour_ms,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral
FROM {_LABELLED} GROUP BY 1
"""

SENTIMENT_SERIES_SQL = f"""
WITH p AS ({HOURLY_SENTIMENT_PIVOT_SQL})
SELECT 'positive' AS sentiment, hour_ms, positive AS n FROM p
UNION ALL SELECT 'negative', hour_ms, negative FROM p
UNION ALL SELECT 'neutral', hour_ms, neutral FROM p
"""

SENTIMENT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral
FROM {_LABELLED}
"""

SENTIMENT_SHARES_SQL = f"""
WITH c AS ({SENTIMENT_COUNTS_SQL}), t AS (SELECT *, positive + negative + neutral AS total FROM c)
SELECT CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * positive / total END AS positive,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * negative / total END AS negative,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * neutral / total END AS neutral
FROM t
"""


def _freq_sql(table: str, key: str) -> str:
    return f"""
SELECT lower({key}) AS {key}, count(*) AS freq,
       100.0 * count(*) / (SELECT count(*) FROM {table} WHERE {key} IS NOT NULL) AS pct
FROM {table} WHERE {key} IS NOT NULL GROUP BY 1
"""


def _top_sql(table: str, key: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, {key}) AS INTEGER) AS rank, {key}, freq, pct
FROM ({_freq_sql(table, key)}) ORDER BY freq DESC, {key} LIMIT {k}
"""


HASHTAG_FREQUENCIES_SQL = _freq_sql("hashtags", "hashtag")
TERM_FREQUENCIES_SQL = _freq_sql("terms", "term")
TOP_HASHTAGS_SQL = _top_sql("hashtags", "hashtag", 5)
TOP_TERMS_SQL = _top_sql("terms", "term", 5)

RUN_STATS_SQL = f"""
SELECT (SELECT count(*) FROM {_LABELLED}) AS num_processed,
       count(*) AS num_batch,
       CASE WHEN count(*) < 2 THEN 0
            ELSE CAST(trunc(((epoch_us(max(process_time)) - epoch_us(min(process_time))) / 1000000)
                            / (count(*) - 1)) AS BIGINT) END AS avg_time_window
FROM batches
"""

BATCH_GAPS_SQL = """
SELECT process_time,
       (epoch_us(process_time) - epoch_us(lag(process_time) OVER (ORDER BY process_time))) // 1000000
           AS gap_seconds
FROM batches
"""

DASHBOARD_REPORT_SQL = f"""
WITH rs AS ({RUN_STATS_SQL}), sh AS ({SENTIMENT_SHARES_SQL}), se AS ({SENTIMENT_SERIES_SQL}),
th AS ({TOP_HASHTAGS_SQL}), tt AS ({TOP_TERMS_SQL})
SELECT rs.num_processed, rs.num_batch, rs.avg_time_window, sh.positive, sh.negative, sh.neutral,
       coalesce((SELECT list({{'sentiment': sentiment, 'hour_ms': hour_ms, 'n': n}} ORDER BY sentiment, hour_ms)
                 FROM se), []) AS series,
       coalesce((SELECT list({{'hashtag': hashtag, 'freq': freq, 'pct': pct}} ORDER BY rank) FROM th), [])
           AS top_hashtags,
       coalesce((SELECT list({{'term': term, 'freq': freq, 'pct': pct}} ORDER BY rank) FROM tt), [])
           AS top_terms
FROM rs, sh
"""
