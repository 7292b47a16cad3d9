"""Names that are probably misspellings of a much more frequent one.

Two words are one typing slip apart only if they agree after at most one character
is left out of each. So words are joined on these shortened forms, of which a word
has as many as characters, and no word is compared with all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.sources.tables import checkpoint_root


def _shortened(word: str) -> Column:
    """The word itself, and the word without each one of its characters."""
    rest = F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(
        F.substring(F.col(word), F.lit(1), i - 1), F.substring(F.col(word), i + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(word), rest))


def one_slip_apart(a: str, b: str) -> Column:
    """Whether inserting, removing or replacing one character, or swapping two
    neighbours, turns one word into the other."""
    swapped = F.transform(F.sequence(F.lit(1), F.char_length(a) - 1), lambda i: F.concat(
        F.substring(F.col(a), F.lit(1), i - 1), F.substring(F.col(a), i + 1, F.lit(1)), F.substring(F.col(a), i, F.lit(1)),
        F.substring(F.col(a), i + 2, F.char_length(a))))
    return (F.levenshtein(a, b) == 1) | ((F.col(a) != F.col(b)) & (F.char_length(a) > 1) & F.array_contains(swapped, F.col(b)))


def corrections(names: DataFrame, factor: int = 5, shortest: int = 5) -> DataFrame:
    """(name, correct): for each (name, freq) row the most frequent name that is one
    slip away and at least `factor` times as frequent. Names of less than
    `shortest` characters take no part, and their digits must agree."""
    named = names.where(F.char_length("name") >= shortest).select("name", "freq", F.regexp_replace("name", "[^0-9]", "").alias("digits"))
    each = named.select("*", F.explode(_shortened("name")).alias("form"))
    frequent = each.where(F.col("freq") >= factor).select(F.col("name").alias("correct"), F.col("freq").alias("n"), "digits", "form")
    pairs = (each.join(frequent, ["form", "digits"]).where(F.col("n") >= factor * F.col("freq"))
             .where(one_slip_apart("name", "correct")))
    return pairs.groupBy("name").agg(F.min(F.struct(-F.col("n"), "correct")).alias("best")).select("name", "best.correct")


def merge_spellings(names: DataFrame, factor: int = 5, shortest: int = 5) -> DataFrame:
    """(name, freq, corrected, merged_freq) for each name that has a correction.

    `corrected` follows corrections of corrections to their end. Each is `factor`
    times as frequent as the one before, so chains are short, and looking up both
    halves of a chain at a time soon reaches their ends."""
    checkpoint_root(names.sparkSession)
    ends = corrections(names, factor, shortest).checkpoint()
    most = names.agg(F.max("freq")).first()[0] or 1
    longest = int(math.log(most, factor)) + 1
    for _ in range(longest.bit_length()):
        further = ends.select(F.col("name").alias("correct"), F.col("correct").alias("end"))
        ends = ends.join(further, "correct", "left").select("name", F.coalesce("end", "correct").alias("correct"))
    ends = ends.join(names, "name").checkpoint()
    total = (ends.groupBy("correct").agg(F.sum("freq").alias("others"))
             .join(names.select(F.col("name").alias("correct"), F.col("freq").alias("own")), "correct"))
    return ends.join(total, "correct").select("name", "freq", F.col("correct").alias("corrected"), (F.col("own") + F.col("others")).alias("merged_freq"))
