"""Counting misspelt hashtags with the ones they mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.spellings import merge_spellings
from moodwire.plans.reports import HASHTAG_FREQUENCIES_SQL, hashtag_frequencies


def merge_hashtag_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that are probably misspellings, what they mean, and its whole count."""
    names = hashtag_frequencies(spark, tables_dir).select("hashtag", "freq").withColumnRenamed("hashtag", "name")
    return merge_spellings(names).withColumnRenamed("name", "hashtag")


# Reference SQL (DuckDB): every pair of hashtags is compared.
MERGE_HASHTAG_SPELLINGS_SQL = f"""
WITH RECURSIVE f AS (SELECT hashtag, freq, regexp_replace(hashtag, '[^0-9]', '', 'g') AS digits FROM ({HASHTAG_FREQUENCIES_SQL})),
c AS (SELECT h.hashtag, h.freq, c.hashtag AS corrected
      FROM f h JOIN f c ON c.freq >= 5 * h.freq AND c.digits = h.digits
      WHERE length(h.hashtag) >= 5 AND length(c.hashtag) >= 5 AND damerau_levenshtein(h.hashtag, c.hashtag) = 1
      QUALIFY row_number() OVER (PARTITION BY h.hashtag ORDER BY c.freq DESC, c.hashtag) = 1),
r AS (SELECT * FROM c UNION ALL SELECT r.hashtag, r.freq, c.corrected FROM r JOIN c ON c.hashtag = r.corrected),
e AS (SELECT * FROM r WHERE corrected NOT IN (SELECT hashtag FROM c))
SELECT e.hashtag, e.freq, e.corrected, CAST(f.freq + sum(e.freq) OVER (PARTITION BY e.corrected) AS BIGINT) AS merged_freq
FROM e JOIN f ON f.hashtag = e.corrected
"""
