"""Matching texts against long lists of phrases.

Looking for each phrase in each text costs texts times phrases. Instead every
phrase is indexed under one short run of its characters, the one that fewest other
phrases hold, and a text is only compared with the phrases whose run it contains.
A phrase has a single run, so each match comes out once, without a `distinct`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in a run; a shorter phrase is its own run.
RUN_LENGTH = 4
#: Largest index, in bytes of its strings, that is sent to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def character_runs(text: Column, length: int) -> Column:
    """All distinct runs of `length` characters of a text, in linear time."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1))


def index_phrases(phrases: DataFrame) -> DataFrame:
    """(run, phrase): each distinct phrase, lower-cased, under its rarest run.
    Null and empty phrases are left out."""
    listed = phrases.select(F.lower("phrase").alias("phrase")).where("phrase <> ''").distinct()
    run = F.lit(None).cast("array<string>")
    for length in range(RUN_LENGTH, 0, -1):
        run = F.when(F.char_length("phrase") >= length, F.coalesce(run, character_runs(F.col("phrase"), length))).otherwise(run)
    runs = listed.select("phrase", F.explode(run).alias("run"))
    held = runs.groupBy("run").agg(F.count("*").alias("holders"))
    return (runs.join(held, "run").groupBy("phrase").agg(F.min(F.struct("holders", "run")).alias("rarest"))
            .select(F.col("rarest.run").alias("run"), "phrase"))


def match_phrases(texts: DataFrame, phrases: DataFrame, text_col: str = "text", key: str | None = None,
                  max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The rows of `texts`, once for each phrase (column `phrase`) that their text
    contains, in any case and also inside longer words.

    An index of up to `max_broadcast_bytes` goes to every executor, and the texts
    stay where they are. For a larger one, `key` must name a unique column of the
    texts: runs are joined with it alone, and texts only with what they may contain."""
    listed = phrases.select(F.lower("phrase").alias("phrase")).where("phrase <> ''")
    size, lengths = listed.agg(F.sum(F.octet_length("phrase") + RUN_LENGTH + 32),
                               F.collect_set(F.least(F.char_length("phrase"), F.lit(RUN_LENGTH)))).first()
    index = index_phrases(phrases).withColumnRenamed("run", "_run")
    lowered = texts.withColumn("_text", F.lower(F.col(text_col)))
    runs = F.flatten(F.array(*(character_runs(F.col("_text"), n) for n in sorted(lengths))).cast("array<array<string>>"))
    found = F.contains("_text", "phrase")
    if (size or 0) <= max_broadcast_bytes:
        return lowered.withColumn("_run", F.explode(runs)).join(F.broadcast(index), "_run").where(found).select(*texts.columns, "phrase")
    if key is None:
        raise ValueError("so long a list of phrases needs the name of a unique column of the texts")
    may = lowered.select(key, F.explode(runs).alias("_run")).join(index, "_run").select(key, "phrase")
    return lowered.join(may, key).where(found).select(*texts.columns, "phrase")
