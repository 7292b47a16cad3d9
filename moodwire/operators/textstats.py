"""Statistics over the words and hashtags of stored messages.

Messages are reduced before anything is exploded: identical hashtag sets or
token lists are grouped and counted first (with a partial aggregation), so
repeated messages and hot hashtags are combined map-side, and pairs are
generated once per distinct set with its count as a weight.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import config
from moodwire.functions import text as T
from moodwire.functions.lookup import lookup_size_ok, make_lookup, with_lookups
from moodwire.functions.timefn import utc_day
from moodwire.operators.reports import labelled


def message_tokens(status_col: str = "status") -> F.Column:
    """Clean-text tokens of a stored status (folded again, cleaned, split)."""
    return T.clean_tokens(T.clean_text(T.fold_case(status_col)))


def hashtag_sets(sentiments: DataFrame) -> DataFrame:
    """(tags, messages): distinct lower-cased hashtags of each stored message,
    sorted, with the number of messages carrying exactly that set."""
    tags = F.array_sort(F.array_distinct(F.transform(T.extract_hashtags("status"), lambda t: F.lower(t))))
    return (sentiments.where(F.col("status").isNotNull()).select(tags.alias("tags"))
            .where(F.size("tags") >= 2)
            .groupBy("tags").agg(F.count(F.lit(1)).alias("messages")))


def hashtag_pairs(sets: DataFrame) -> DataFrame:
    """(tag_a, tag_b, n): messages carrying both, tag_a < tag_b."""
    pairs = F.flatten(F.transform(F.col("tags"), lambda a, i: F.transform(
        F.slice(F.col("tags"), i + 2, F.size("tags")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    exploded = sets.select(F.explode(pairs).alias("p"), "messages")
    return exploded.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.sum("messages").cast("bigint").alias("n"))


def hashtag_cooccurrence(sentiments: DataFrame) -> DataFrame:
    return hashtag_pairs(hashtag_sets(sentiments))


def top_bigrams(sentiments: DataFrame, k: int = 20,
                stop_words: Iterable[str] = config.STOP_WORDS) -> DataFrame:
    """The k most frequent adjacent token pairs whose tokens are not stop words."""
    stops = list(stop_words)
    toks = sentiments.where(F.col("status").isNotNull()).select(
        F.transform(message_tokens(), lambda t: F.lower(t)).alias("t"))
    grams = toks.select(F.explode(F.filter(
        F.arrays_zip(F.col("t").alias("first"), F.slice(F.col("t"), 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second")),
        lambda g: g["second"].isNotNull() & ~g["first"].isin(stops) & ~g["second"].isin(stops)
    )).alias("g"))
    counts = grams.groupBy(F.col("g.first").alias("first"), F.col("g.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "first", "second").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("n"), "first", "second")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "first", "second", "n")


def term_negativity_lift(sentiments: DataFrame, min_rows: int = 50,
                         stop_words: Iterable[str] = config.STOP_WORDS) -> DataFrame:
    """Per term in at least `min_rows` labelled messages: rows, negative rows
    and lift = P(negative | term) / P(negative)."""
    stops = list(stop_words)
    lab = labelled(sentiments)
    terms = F.array_distinct(F.filter(F.transform(message_tokens(), lambda t: F.lower(t)),
                                      lambda t: ~t.isin(stops)))
    rows = lab.select((F.col("label") == "negative").alias("_neg"),
                      F.when(F.col("status").isNotNull(), terms).alias("_terms"))
    overall = rows.agg(F.count(F.lit(1)).alias("_all"), F.count_if("_neg").alias("_all_neg"))
    per = (rows.select("_neg", F.explode("_terms").alias("term"))
           .groupBy("term").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_neg").alias("negative"))
           .where(F.col("rows") >= min_rows))
    out = per.join(F.broadcast(overall), on=F.lit(True), how="inner")
    return out.select("term", "rows", "negative",
                      F.try_divide(F.col("negative") / F.col("rows"),
                                   F.col("_all_neg") / F.col("_all")).alias("lift"))


def lexicon_coverage_daily(sentiments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per UTC event day: scored tokens (longer than one character), those the
    lexicon knows, and their share."""
    n = lexicon.count()
    toks = sentiments.where(F.col("status").isNotNull()).select(
        utc_day("status_time").alias("day"),
        F.filter(message_tokens(), lambda t: F.length(t) > 1).alias("_t"))
    if lookup_size_ok(n):
        lex = make_lookup(lexicon.select("word", F.lit(True).alias("known")), "word", "known", n, "_lex")
        with_known = with_lookups(toks, [lex], {
            "_n": F.size("_t"), "_k": F.size(F.filter("_t", lambda t: lex.get(t).isNotNull()))})
        agg = with_known.groupBy("day").agg(F.sum("_n").cast("bigint").alias("tokens"),
                                            F.sum("_k").cast("bigint").alias("known"))
    else:
        words = lexicon.select(F.col("word").alias("_w")).distinct()
        ex = toks.select("day", F.explode("_t").alias("_w"))
        joined = ex.join(words.withColumn("_hit", F.lit(1)), "_w", "left")
        agg = joined.groupBy("day").agg(F.count(F.lit(1)).alias("tokens"),
                                        F.count("_hit").alias("known"))
    return agg.select("day", "tokens", "known",
                      F.when(F.col("tokens") > 0, F.col("known") / F.col("tokens")).alias("coverage"))
