"""Dashboard reports over the stored result tables.

Every count is a hash aggregation with a map-side partial step, so a hot key
(one hashtag or term holding a large share of rows) is combined before the
shuffle. Totals are one-row aggregates attached by broadcast, top-k lists use
`orderBy().limit()` (a distributed take-ordered), and ordered gaps between
batches are computed per day with a small per-day boundary table, so no step
puts a whole table into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import LOWER_LABELS
from moodwire.functions.timefn import hour_epoch_ms, utc_day


def _one_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (broadcast, no shuffle)."""
    return df.join(F.broadcast(row), on=F.lit(True), how="inner")


def labelled(sentiments: DataFrame) -> DataFrame:
    """Rows whose label, lower-cased, is positive, negative or neutral; adds
    `label` (lower case)."""
    return (sentiments.withColumn("label", F.lower("sentiment"))
            .where(F.col("label").isin(*LOWER_LABELS)))


def hourly_sentiment_counts(sentiments: DataFrame) -> DataFrame:
    """(hour_ms, sentiment, n): labelled rows per UTC event hour and label."""
    return (labelled(sentiments)
            .groupBy(hour_epoch_ms("status_time").alias("hour_ms"), F.col("label").alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_sentiment_pivot(sentiments: DataFrame) -> DataFrame:
    """(hour_ms, positive, negative, neutral), zeros for absent labels."""
    lab = labelled(sentiments)
    return lab.groupBy(hour_epoch_ms("status_time").alias("hour_ms")).agg(
        *[F.count_if(F.col("label") == l).alias(l) for l in LOWER_LABELS])


def sentiment_series(sentiments: DataFrame) -> DataFrame:
    """(sentiment, hour_ms, n) for every pivot hour and all three labels."""
    piv = hourly_sentiment_pivot(sentiments)
    return piv.unpivot("hour_ms", list(LOWER_LABELS), "sentiment", "n").select(
        "sentiment", "hour_ms", "n")


def sentiment_counts(sentiments: DataFrame) -> DataFrame:
    """One row: positive, negative, neutral counts (zeros for an empty table)."""
    lab = labelled(sentiments)
    return lab.agg(*[F.count_if(F.col("label") == l).alias(l) for l in LOWER_LABELS])


def shares_of(labels: Iterable[str]) -> list[Column]:
    """Percentage of each label's count column among all of them."""
    total = _all_labels()
    return [F.coalesce(F.lit(100.0) * F.try_divide(F.col(l), F.when(total > 0, total)), F.lit(0.0))
            .cast("double").alias(l) for l in labels]


def sentiment_shares(sentiments: DataFrame) -> DataFrame:
    """One row: percentage of each label among counted rows (zeros if none)."""
    return sentiment_counts(sentiments).select(*shares_of(LOWER_LABELS))


def frequencies(df: DataFrame, key: str) -> DataFrame:
    """(key, freq, pct): occurrences of each lower-cased non-null key and its
    share of all non-null rows."""
    keyed = df.where(F.col(key).isNotNull()).select(F.lower(F.col(key)).alias(key))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("freq"))
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    return _one_row(counts, total).select(
        key, "freq", (F.lit(100.0) * F.col("freq") / F.col("_total")).alias("pct"))


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """(rank, key, freq, pct): the k most frequent keys as in `frequencies`,
    ties by key (code-point order).

    One scan counts every key and, as the row with a null key, all of them; that
    row comes first, then the k best."""
    keyed = df.where(F.col(key).isNotNull()).select(F.lower(F.col(key)).alias(key))
    counts = keyed.rollup(key).agg(F.count(F.lit(1)).alias("freq"))
    top = counts.orderBy(F.asc_nulls_first(F.when(F.col(key).isNotNull(), 1)), F.desc("freq"), F.asc(key)).limit(k + 1)
    total = F.max("freq").over(Window.partitionBy())
    ranked = top.withColumn("pct", F.lit(100.0) * F.col("freq") / total).where(F.col(key).isNotNull())
    w = Window.orderBy(F.desc("freq"), F.asc(key))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), key, "freq", "pct")


def run_stats(sentiments: DataFrame, batches: DataFrame) -> DataFrame:
    """One row: num_processed (labelled sentiments rows), num_batch (batches
    rows) and avg_time_window, the truncated mean gap between batches."""
    counts = sentiment_counts(sentiments).select(_all_labels().alias("num_processed"))
    return _one_row(counts, batch_stats(batches))


def _all_labels() -> Column:
    return sum((F.col(l) for l in LOWER_LABELS[1:]), F.col(LOWER_LABELS[0]))


def batch_stats(batches: DataFrame) -> DataFrame:
    """One row: num_batch and avg_time_window."""
    b = batches.agg(F.count(F.lit(1)).alias("num_batch"),
                    F.min("process_time").alias("_first"), F.max("process_time").alias("_last"))
    span = F.unix_seconds("_last") - F.unix_seconds("_first")
    avg = F.when(F.col("num_batch") >= 2,
                 (span / (F.col("num_batch") - 1)).cast("bigint")).otherwise(F.lit(0))
    return b.select("num_batch", F.coalesce(avg, F.lit(0)).cast("bigint").alias("avg_time_window"))


def batch_gaps(batches: DataFrame) -> DataFrame:
    """(process_time, gap_seconds) in time order; null for the earliest row.

    Gaps are taken within each UTC day of process_time (a window partitioned
    by day), and the first row of a day is matched to the last time of the
    previous day with data through a per-day table of first and last times."""
    t = batches.select("process_time", utc_day("process_time").alias("_day"))
    w = Window.partitionBy("_day").orderBy("process_time")
    within = t.withColumn("_prev", F.lag("process_time").over(w))
    days = t.groupBy("_day").agg(F.max("process_time").alias("_last"))
    dw = Window.orderBy("_day")
    days = days.select("_day", F.lag("_last").over(dw).alias("_prev_day_last"))
    # One row per day with data: small and bounded by the time span, so it is
    # broadcast to the join.
    joined = within.join(F.broadcast(days), "_day", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    return joined.select("process_time",
                         (F.unix_seconds("process_time") - F.unix_seconds(prev)).alias("gap_seconds"))


def dashboard_snapshot(sentiments: DataFrame, hashtags: DataFrame, terms: DataFrame,
                       batches: DataFrame, k: int = 5) -> DataFrame:
    """One row: run statistics, label shares, the hourly series and the top
hashtags and terms, as arrays of structs ready for JSON. Each table is
    scanned once: counts, shares and series all come from the hourly counts."""
    hours = hourly_sentiment_pivot(sentiments).agg(
        *[F.coalesce(F.sum(l), F.lit(0)).alias(l) for l in LOWER_LABELS],
        F.collect_list(F.struct("hour_ms", *LOWER_LABELS)).alias("_hours"))

    def series_of(label: str) -> Column:
        return F.transform("_hours", lambda h: F.struct(
            F.lit(label).alias("sentiment"), h["hour_ms"].alias("hour_ms"), h[label].alias("n")))

    series = F.sort_array(F.flatten(F.array(*[series_of(l) for l in LOWER_LABELS])))
    stats = hours.select(_all_labels().alias("num_processed"), *shares_of(LOWER_LABELS), series.alias("series"))
    tags = top_k(hashtags, "hashtag", k).agg(
        F.sort_array(F.collect_list(F.struct("rank", "hashtag", "freq", "pct"))).alias("_t"))
    words = top_k(terms, "term", k).agg(
        F.sort_array(F.collect_list(F.struct("rank", "term", "freq", "pct"))).alias("_w"))
    out = _one_row(_one_row(_one_row(stats, batch_stats(batches)), tags), words)

    def drop_rank(arr: Column, key: str) -> Column:
        return F.transform(arr, lambda e: F.struct(
            e[key].alias(key), e["freq"].alias("freq"), e["pct"].alias("pct")))

    return out.select(
        "num_processed", "num_batch", "avg_time_window", "positive", "negative", "neutral",
        "series",
        drop_rank(F.col("_t"), "hashtag").alias("top_hashtags"),
        drop_rank(F.col("_w"), "term").alias("top_terms"))


def to_json_report(snapshot: DataFrame) -> Column:
    """The snapshot row as one JSON document."""
    return F.to_json(F.struct(*[F.col(c) for c in snapshot.columns]))


def page_report(snapshot: DataFrame) -> Column:
    """The snapshot row in the layout that the dashboard page reads: a JSON list of
    the run statistics, the label shares, the hourly series of each label, and the top
    hashtags and terms as [name, frequency, percentage]."""
    def mixed(*values: Column) -> Column:
        return F.array(*(v.cast("variant") for v in values))

    def hours(label: str) -> Column:
        points = F.filter("series", lambda p: F.lower(p["sentiment"]) == label)
        return F.sort_array(F.transform(points, lambda p: F.array(p["hour_ms"], p["n"]))).alias(label)

    labels = ("positive", "negative", "neutral")
    parts = (F.struct("num_processed", "num_batch", "avg_time_window"), F.struct(*labels), F.struct(*map(hours, labels)),
             F.transform("top_hashtags", lambda t: mixed(t["hashtag"], t["freq"], t["pct"])),
             F.transform("top_terms", lambda t: mixed(t["term"], t["freq"], t["pct"])))
    return F.to_json(F.array(*(F.to_variant_object(p) for p in parts)))
