"""Time series, rankings per day and trend detection.

Per-day top-k uses `row_number` over a window partitioned by day with a rank
filter; Spark plans it with a partial window-group limit before the shuffle,
so each map task sends at most k rows per day. Trailing baselines are range
windows over pre-aggregated series (one row per key and hour or day), whose
size is bounded by the time span, not by the raw row count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire import config
from moodwire.functions import text as T
from moodwire.functions.timefn import hour_epoch_ms, hour_start, utc_day
from moodwire.operators.reports import labelled


def top_per_day(df: DataFrame, key: str, k: int) -> DataFrame:
    """(day, rank, key, freq, pct): the k most frequent lower-cased keys of
    each UTC event day; pct is against all non-null rows of the day."""
    keyed = df.where(F.col(key).isNotNull()).select(
        utc_day("status_time").alias("day"), F.lower(F.col(key)).alias(key))
    counts = keyed.groupBy("day", key).agg(F.count(F.lit(1)).alias("freq"))
    per_day = keyed.groupBy("day").agg(F.count(F.lit(1)).alias("_day_total"))
    w = Window.partitionBy("day").orderBy(F.desc("freq"), F.asc(key))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # One row per day: bounded by the time span, broadcast.
    return top.join(F.broadcast(per_day), "day").select(
        "day", F.col("rank").cast("int").alias("rank"), key, "freq",
        (F.lit(100.0) * F.col("freq") / F.col("_day_total")).alias("pct"))


def hourly_key_counts(df: DataFrame, key: str) -> DataFrame:
    """(hour_start, key, n) for lower-cased non-null keys."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(hour_start("status_time").alias("hour_start"), F.lower(F.col(key)).alias(key))
            .agg(F.count(F.lit(1)).alias("n")))


def trending(hourly: DataFrame, key: str, *, min_count: int = 10, factor: float = 3.0,
             hours: int = 24) -> DataFrame:
    """Keys whose hourly count n is at least `min_count` and `factor` times
    their mean count over the previous `hours` hours (absent hours count 0)."""
    secs = F.unix_seconds("hour_start")
    w = Window.partitionBy(key).orderBy(secs).rangeBetween(-hours * 3600, -3600)
    base = F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(hours))
    out = hourly.withColumn("baseline", base.cast("double"))
    return out.where((F.col("n") >= min_count) & (F.col("n") >= F.lit(factor) * F.col("baseline"))).select(
        "hour_start", key, "n", "baseline",
        F.when(F.col("baseline") > 0, F.col("n") / F.col("baseline")).alias("ratio"))


def emerging(df: DataFrame, key: str, *, min_count: int = 20, min_score: float = 4.0,
             days: int = 7) -> DataFrame:
    """(day, key, count, prior, score) where the day's count is at least
    `min_count` and count / (1 + prior) at least `min_score`; prior is the
    mean daily count over the previous `days` days (absent days count 0)."""
    daily = (df.where(F.col(key).isNotNull())
             .groupBy(utc_day("status_time").alias("day"), F.lower(F.col(key)).alias(key))
             .agg(F.count(F.lit(1)).alias("count")))
    dn = F.unix_date("day")
    w = Window.partitionBy(key).orderBy(dn).rangeBetween(-days, -1)
    prior = (F.coalesce(F.sum("count").over(w), F.lit(0)) / F.lit(float(days))).cast("double")
    out = daily.withColumn("prior", prior).withColumn("score", F.col("count") / (1 + F.col("prior")))
    return out.where((F.col("count") >= min_count) & (F.col("score") >= min_score)).select(
        "day", key, "count", "prior", "score")


def sentiment_share_hourly(sentiments: DataFrame) -> DataFrame:
    """(hour_ms, total, positive, negative, neutral) shares per event hour."""
    lab = labelled(sentiments)
    counts = lab.groupBy(hour_epoch_ms("status_time").alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("label") == l).alias(f"_{l}") for l in config.LOWER_LABELS])
    return counts.select("hour_ms", "total", *[
        (F.lit(100.0) * F.col(f"_{l}") / F.col("total")).alias(l) for l in config.LOWER_LABELS])


def daily_sentiment_index(sentiments: DataFrame) -> DataFrame:
    """(day, positive, negative, neutral, net_index) per UTC event day."""
    lab = labelled(sentiments)
    c = lab.groupBy(utc_day("status_time").alias("day")).agg(
        *[F.count_if(F.col("label") == l).alias(l) for l in config.LOWER_LABELS])
    total = F.col("positive") + F.col("negative") + F.col("neutral")
    return c.select("day", "positive", "negative", "neutral",
                    ((F.col("positive") - F.col("negative")) / total).alias("net_index"))


def negative_spikes(shares: DataFrame, *, min_total: int = 30, jump: float = 15.0,
                    hours: int = 24) -> DataFrame:
    """Hours whose negative share exceeds the mean share of the hours present
    in the previous `hours` hours by at least `jump` points.

    The hourly table has one row per hour with messages, so this window over
    all hours handles a series bounded by the time span."""
    w = Window.orderBy("hour_ms").rangeBetween(-hours * 3_600_000, -1)
    out = shares.withColumn("baseline", F.avg("negative").over(w))
    return out.where(F.col("baseline").isNotNull() & (F.col("total") >= min_total)
                     & (F.col("negative") >= F.col("baseline") + jump)).select(
        "hour_ms", "total", "negative", "baseline",
        (F.col("negative") - F.col("baseline")).alias("jump"))


def _carried_hashtags(sentiments: DataFrame) -> DataFrame:
    """(status_time, label, hashtag): one row per labelled message and distinct
    lower-cased hashtag."""
    lab = labelled(sentiments).where(F.col("status").isNotNull())
    return lab.select("status_time", "label", F.explode(F.array_distinct(F.transform(
        T.extract_hashtags("status"), lambda t: F.lower(t)))).alias("hashtag"))


def hashtag_sentiment_trend_daily(hashtags: DataFrame, sentiments: DataFrame, *, min_count: int = 20,
                                  days: int = 7) -> DataFrame:
    """Negative share of each hashtag with at least `min_count` rows on a day,
    beside its share over the `days` calendar days before.

    Both tables are counted per day and hashtag before anything is ordered, so
    a hashtag's window holds one row per day."""
    stored = hashtags.where(F.col("hashtag").isNotNull()).groupBy(
        utc_day("status_time").alias("day"), F.lower("hashtag").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    carried = _carried_hashtags(sentiments).groupBy(utc_day("status_time").alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("label") == "negative").alias("negative"))
    both = stored.join(carried, ["day", "hashtag"], "full").fillna(0, ["occurrences", "messages", "negative"])
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    out = both.withColumn("baseline", F.try_divide(F.sum("negative").over(before), F.sum("messages").over(before)))
    return out.where(F.col("occurrences") >= min_count).select(
        "day", "hashtag", "occurrences", "messages", "negative",
        F.try_divide("negative", "messages").alias("negative_share"), "baseline")


def hashtag_sentiment_mix(sentiments: DataFrame) -> DataFrame:
    """Per hashtag carried by labelled messages: label counts and negative
    share; a message counts once per distinct hashtag."""
    c = _carried_hashtags(sentiments).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("label") == l).alias(l) for l in config.LOWER_LABELS])
    return c.select("hashtag", "messages", "positive", "negative", "neutral",
                    (F.col("negative") / F.col("messages")).alias("negative_share"))


def topic_sentiment_daily(sentiments: DataFrame,
                          topics: Iterable[str] = config.TOPIC_PHRASES) -> DataFrame:
    """(day, topic, positive, negative, neutral) over labelled stored messages
    mentioning each topic phrase (substring of the lower-cased status)."""
    lab = labelled(sentiments).where(F.col("status").isNotNull())
    rows = lab.select(utc_day("status_time").alias("day"), "label",
                      F.explode(T.matching_phrases(F.lower("status"), topics)).alias("topic"))
    return rows.groupBy("day", "topic").agg(
        *[F.count_if(F.col("label") == l).alias(l) for l in config.LOWER_LABELS])

