"""Audits and maintenance of the stored result tables, batch by batch.

A batch is identified by its process_time. Counting per process time is a
hash aggregation; the audit combines the four tables with a union of
per-table counts (one row per table and process time) and one more
aggregation, instead of joining the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.timefn import default_status_time, hour_start
from moodwire.operators.approx import delays


def batch_message_counts(sentiments: DataFrame) -> DataFrame:
    """(process_time, status_count): sentiments rows per process time."""
    return sentiments.groupBy("process_time").agg(F.count(F.lit(1)).alias("status_count"))


def reconcile_batches(sentiments: DataFrame, hashtags: DataFrame, terms: DataFrame,
                      batches: DataFrame) -> DataFrame:
    """Per process time: rows in each table, summary rows and their total,
    and a state: no_messages, no_summary, replayed, count_mismatch or ok."""
    zero = F.lit(0).cast("bigint")

    def counts(df: DataFrame, col: str) -> DataFrame:
        return df.groupBy("process_time").agg(F.count(F.lit(1)).alias(col))

    parts = [counts(sentiments, "sentiment_rows"), counts(hashtags, "hashtag_rows"),
             counts(terms, "term_rows"),
             batches.groupBy("process_time").agg(F.count(F.lit(1)).alias("summary_rows"),
                                                 F.sum("status_count").alias("summary_total"))]
    cols = ["sentiment_rows", "hashtag_rows", "term_rows", "summary_rows", "summary_total"]
    aligned = [p.select("process_time", *[F.col(c) if c in p.columns else zero.alias(c) for c in cols])
               for p in parts]
    u = aligned[0]
    for p in aligned[1:]:
        u = u.unionByName(p)
    agg = u.groupBy("process_time").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    state = (F.when(F.col("sentiment_rows") == 0, "no_messages")
             .when(F.col("summary_rows") == 0, "no_summary")
             .when(F.col("summary_rows") > 1, "replayed")
             .when(F.col("summary_total") != F.col("sentiment_rows"), "count_mismatch")
             .otherwise("ok"))
    return agg.withColumn("state", state)


def status_time_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, kind, n) over the rows of each table."""
    out = None
    for name, df in tables.items():
        lag_s = F.unix_seconds("process_time") - F.unix_seconds("status_time")
        kind = (F.when(F.col("status_time") == default_status_time(), "default")
                .when(F.col("status_time") > F.col("process_time"), "future")
                .when(lag_s > 86400, "late_1d")
                .when(lag_s > 3600, "late_1h")
                .otherwise("on_time"))
        c = df.groupBy(F.lit(name).alias("table_name"), kind.alias("kind")).agg(
            F.count(F.lit(1)).alias("n"))
        out = c if out is None else out.unionByName(c)
    return out


def processing_delay_daily(sentiments: DataFrame) -> DataFrame:
    """Per UTC day of process_time: exact count, min, max, mean and lower
    median of the delay.

    The median is exact: delays are whole seconds, so each day's delays are
    first counted per distinct value (a partial aggregation), and the median
    is the value where the running count reaches ceil(messages / 2)."""
    d = delays(sentiments)
    per_value = d.groupBy("day", "delay").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("day").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.withColumn("_cum", F.sum("_c").over(w))
    stats = d.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), F.min("delay").alias("min_delay"),
                                 F.max("delay").alias("max_delay"), F.avg("delay").alias("mean_delay"))
    target = stats.select("day", "messages", ((F.col("messages") + 1) / 2).cast("bigint").alias("_t"))
    med = (cum.join(F.broadcast(target), "day").where(F.col("_cum") >= F.col("_t"))
           .groupBy("day").agg(F.min("delay").alias("median_delay")))
    return stats.join(F.broadcast(med), "day").select(
        "day", "messages", "min_delay", "max_delay", "mean_delay", "median_delay")


def busiest_batches(batches: DataFrame, k: int = 10) -> DataFrame:
    """(rank, process_time, status_count) of the k largest distinct batches."""
    top = batches.select("process_time", "status_count").distinct().orderBy(
        F.desc("status_count"), "process_time").limit(k)
    w = Window.orderBy(F.desc("status_count"), "process_time")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "process_time", "status_count")


def batch_throughput_hourly(batches: DataFrame) -> DataFrame:
    """Per UTC hour of process_time: batches, messages, largest and mean size."""
    return batches.groupBy(hour_start("process_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("status_count").cast("bigint").alias("messages"),
        F.max("status_count").alias("max_batch"),
        (F.sum("status_count") / F.count(F.lit(1))).alias("mean_batch"))


def _counted_rows(sentiments: DataFrame) -> DataFrame:
    """Distinct sentiments rows and how often each occurs (_m).

    Few rows repeat. Counting them in each piece of the input first, as Spark does
    by itself, would hold nearly the whole piece in memory and spare no shuffling,
    so equal rows are brought together before."""
    row = ("process_time", "status_time", "status", "sentiment")
    return sentiments.repartition(*row).groupBy(*row).agg(F.count(F.lit(1)).alias("_m"))


def replayed_batches(sentiments: DataFrame, batches: DataFrame) -> DataFrame:
    """(process_time, k) of the batches replayed k >= 2 times as a whole: all
    k summaries agree on c, sentiments has k * c rows at that time, and every
    distinct row there occurs a multiple of k times."""
    summ = batches.groupBy("process_time").agg(
        F.count(F.lit(1)).alias("k"), F.min("status_count").alias("_cmin"),
        F.max("status_count").alias("_cmax")).where((F.col("k") >= 2) & (F.col("_cmin") == F.col("_cmax")))
    rows = _counted_rows(sentiments)
    per_time = rows.join(summ, "process_time").groupBy("process_time", "k", "_cmin").agg(
        F.sum("_m").alias("_rows"), F.count_if(F.col("_m") % F.col("k") != 0).alias("_odd"))
    return per_time.where((F.col("_rows") == F.col("k") * F.col("_cmin")) & (F.col("_odd") == 0)).select(
        "process_time", "k")


def dedupe_replayed_batches(sentiments: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct sentiments rows with their multiplicity divided by k where
    the batch was replayed k times as a whole."""
    rows = _counted_rows(sentiments)
    rep = replayed_batches(sentiments, batches)
    return rows.join(rep, "process_time", "left").select(
        "process_time", "status_time", "status", "sentiment",
        (F.col("_m") / F.coalesce(F.col("k"), F.lit(1))).cast("bigint").alias("copies"))


def expand_copies(deduped: DataFrame, cols: list[str]) -> DataFrame:
    """Back to one row per copy (for rewriting a table)."""
    return deduped.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_x")).drop("_x")

