"""Near-identical texts of different authors: an exact similarity join on word
sets.

Statuses with the same words form one group, so a text posted thousands of times
is compared once. Groups meet on several of their rarest words at a time: two sets
that share enough words must share some of the first few in any common order
(prefix filtering). Even where each word is frequent, few sets hold the same three.
Counts of copies come from the groups' authors, never from pairs of statuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.sources.tables import checkpoint_root


#: How many common words two sets meet on, by the size of the smaller one: (largest size, words), and one word
#: beyond. More words make fewer chance meetings, but also more keys for a long text.
KEY_WORDS = ((24, 3), (200, 2))


def _least_shared(size: Column, other: Column, percent: int) -> Column:
    """Words that two similar sets of these sizes share at least."""
    return F.ceil((size + other) * percent / (100.0 + percent) - 1e-9).cast("int")


def _key_words(size: Column, percent: int) -> Column:
    """On how many words a set of this size meets sets that are no smaller."""
    words = F.lit(1)
    for largest, n in reversed(KEY_WORDS):
        words = F.when(size <= largest, n).otherwise(words)
    return F.least(words, _least_shared(size, size, percent))


def _keys(sets: DataFrame, lengths: Column, shared: Column) -> DataFrame:
    """(group, size, n, key, after): a key for each choice of n words among those of
    which a similar set must hold n, for every n in `lengths`. `shared` is the least
    number of common words, `after` the number of words behind the last one chosen."""
    rows = sets.select("group", "size", "words", shared.alias("shared"), F.explode(lengths).alias("n")).select(
        "group", "size", "n", F.xxhash64("n").alias("key"), F.col("size").alias("after"),
        F.slice("words", F.lit(1), F.col("size") - F.col("shared") + F.col("n")).alias("rest"))
    for i in range(1, max(n for _, n in KEY_WORDS) + 1):
        more = F.col("n") >= i
        rows = rows.select("*", F.posexplode(F.when(more, F.col("rest")).otherwise(F.array(F.lit("")))).alias("pos", "word")).select(
            "group", "size", "n", F.xxhash64("key", "word").alias("key"),
            F.when(more, F.col("after") - F.col("pos") - 1).otherwise(F.col("after")).alias("after"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"))
    return rows.drop("rest")


def _possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """(group, other): all pairs of sets that can be similar by the rare words they
    have in common. `sets` has group, size and words, the rarest first."""
    size = F.col("size")
    least = F.ceil(size * percent / 100.0 - 1e-9).cast("int")
    a = _keys(sets, F.array(_key_words(size, percent)), _least_shared(size, size, percent)).alias("a")
    b = _keys(sets, F.array_distinct(F.transform(F.sequence(least, size), lambda s: _key_words(s, percent))), least).alias("b")
    a_size, b_size = F.col("a.size"), F.col("b.size")
    # The first common words are the key, so all others lie behind them in both sets.
    enough = F.col("a.n") + F.least("a.after", "b.after") >= _least_shared(a_size, b_size, percent)
    return a.join(b, (F.col("a.key") == F.col("b.key")) & enough & (
        (a_size < b_size) | ((a_size == b_size) & (F.col("a.group") < F.col("b.group"))))).select(
        F.col("a.group").alias("group"), F.col("b.group").alias("other")).distinct()


def _similar_groups(groups: DataFrame, percent: int) -> DataFrame:
    """(group, other): pairs of word sets whose shared words are at least
    `percent` of their distinct words together, in both directions and each
    group with itself. `groups` has group and words."""
    each = groups.select("group", F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    ordered = each.join(rarity, "word").groupBy("group").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_n", "word"))), lambda w: w["word"]).alias("words"))
    sets = ordered.withColumn("size", F.size("words")).checkpoint(eager=True)
    shared = F.size(F.array_intersect("words", "others"))
    links = (_possible_pairs(sets, percent).join(sets.select("group", "words"), "group")
             .join(sets.select(F.col("group").alias("other"), F.col("words").alias("others")), "other")
             .where(shared * (100 + percent) >= (F.size("words") + F.size("others")) * percent))
    return links.select(F.explode(F.array(
        F.struct("group", "other"), F.struct(F.col("other").alias("group"), F.col("group").alias("other")))).alias("l")
    ).select("l.*").unionByName(groups.select("group", F.col("group").alias("other")))


def similar_statuses(statuses: DataFrame, percent: int = 70, min_words: int = 4) -> DataFrame:
    """One row per status with a copy: another author's status whose shared
    words are at least `percent` of the distinct words of both. Columns:
    status_id, copies, authors (distinct authors of the copies) and first_id
    (smallest id among the status and its copies).

    `statuses` has a unique status_id, user_id and words (distinct). Statuses
    with fewer than `min_words` words take no part."""
    checkpoint_root(statuses.sparkSession)
    rows = statuses.where(F.size("words") >= min_words).select(
        "status_id", "user_id", F.sort_array("words").alias("words"))
    by_author = rows.groupBy("words", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min("status_id").alias("first"))
    groups = by_author.groupBy("words").agg(F.min("first").alias("group"))
    rows = rows.join(groups, "words").checkpoint(eager=True)
    groups = rows.where(F.col("status_id") == F.col("group")).select("group", "words")
    authors = rows.groupBy(F.col("group").alias("other"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("status_id").alias("first"))
    # Authors of every group's similar groups, the group's own among them.
    around = (_similar_groups(groups, percent).join(authors, "other").groupBy("group", "user_id")
              .agg(F.sum("n").alias("n"), F.min("first").alias("first")).checkpoint(eager=True))
    total = around.groupBy("group").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("everyone"),
                                        F.min(F.struct("first", "user_id")).alias("best"))
    # The earliest status of anyone but the best one's author.
    second = around.join(total.select("group", "best"), "group").where(
        F.col("user_id") != F.col("best.user_id")).groupBy("group").agg(F.min("first").alias("second"))
    shared = total.where(F.col("everyone") > 1).join(second, "group")
    first = F.when(F.col("user_id") == F.col("best.user_id"), F.col("second")).otherwise(F.col("best.first"))
    return (rows.select("status_id", "user_id", "group").join(shared, "group")
            .join(around.select("group", "user_id", "n"), ["group", "user_id"])
            .select("status_id", (F.col("all") - F.col("n")).alias("copies"),
                    (F.col("everyone") - 1).alias("authors"), F.least("status_id", first).alias("first_id")))
