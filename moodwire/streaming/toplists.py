"""Top lists of a stream in memory that does not grow with the vocabulary.

Exact running counts would keep every name ever seen. Instead a fixed number of
counters is kept for each list (a Misra-Gries summary): whenever a micro-batch leaves
more names than that, all counts are lowered by that of the first name beyond, and
names without a count left are dropped. A count is then too low by at most the
number of rows divided by the number of counters; what was taken off is stored too.

The summary lives in two slots beside the checkpoint. Each micro-batch reads the slot
of the one before it and writes the other as a single file. A micro-batch that runs
again after a failure therefore finds what it found the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.sources.tables import path_exists, work_dir
from moodwire.streaming.live import run_until_caught_up, stream_table

#: Counters for each list: counts are at most 0.01% of all rows too low.
COUNTERS = 10_000
_STATE = "batch long, kind string, name string, freq long, slot int"


def _state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STATE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _STATE)


def _newest(state: DataFrame) -> tuple[int, int]:
    """The latest micro-batch in the state and its slot."""
    return state.groupBy("batch", "slot").count().orderBy(F.desc("batch")).select("batch", "slot").first() or (-1, 1)


def update_summary(rows: DataFrame, path: str, batch: int, counters: int = COUNTERS) -> None:
    """Add the (kind, name) rows of a micro-batch to the summary at `path`."""
    spark = rows.sparkSession
    earlier = _state(spark, path).where(F.col("batch") < batch)
    last, slot = _newest(earlier)
    counts = (rows.groupBy("kind", "name").agg(F.count("*").alias("freq"))
              .unionByName(earlier.where(F.col("batch") == last).select("kind", "name", "freq"))
              .groupBy("kind", "name").agg(F.sum("freq").alias("freq"))).persist()
    try:
        kept = None
        for kind, in counts.select("kind").distinct().collect():
            # The row without a name holds what was taken off all counts.
            names = counts.where(F.col("kind") == kind)
            beyond = names.where("name is not null").orderBy(F.desc("freq")).offset(counters).select("freq").first()
            off = beyond[0] if beyond else 0
            taken = spark.createDataFrame([(kind, None, off)], "kind string, name string, freq long").unionByName(
                names.where("name is null")).groupBy("kind", "name").agg(F.sum("freq").alias("freq"))
            part = names.where(F.col("name").isNotNull() & (F.col("freq") > off)).withColumn("freq", F.col("freq") - off).unionByName(taken)
            kept = part if kept is None else kept.unionByName(part)
        if kept is not None:
            kept.select(F.lit(batch).cast("long").alias("batch"), "kind", "name", "freq").coalesce(1).write.mode("overwrite").parquet(
                f"{path}/slot={1 - slot}")
    finally:
        counts.unpersist()


def read_top_lists(spark: SparkSession, path: str, length: int = 5) -> DataFrame:
    """(kind, rank, name, freq): the most frequent names of each kind so far."""
    state = _state(spark, path)
    newest = state.where((F.col("batch") == _newest(state)[0]) & F.col("name").isNotNull())
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("freq"), "name"))
    return newest.select("kind", rank.alias("rank"), "name", "freq").where(F.col("rank") <= length)


def run_top_lists(hashtags: DataFrame, terms: DataFrame, path: str, checkpoint: str, *, counters: int = COUNTERS,
                  trigger: dict | None = None) -> None:
    """Follow streams of the hashtags and terms tables and keep the summary at
    `path` current, in any letter case; rows without a name are left out."""
    named = [stream.where(F.col(kind).isNotNull()).select(F.lit(kind).alias("kind"), F.lower(kind).alias("name"))
             for kind, stream in (("hashtag", hashtags), ("term", terms))]
    run_until_caught_up(named[0].unionByName(named[1]), lambda rows, batch: update_summary(rows, path, batch, counters),
                        checkpoint, trigger=trigger)


def live_top_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent hashtags and terms after both tables streamed in."""
    out = work_dir(spark, "top-lists")
    run_top_lists(stream_table(spark, tables_dir, "hashtags"), stream_table(spark, tables_dir, "terms"), f"{out}/summary", f"{out}/checkpoint")
    return read_top_lists(spark, f"{out}/summary")
