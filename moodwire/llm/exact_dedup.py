"""Exact duplicates among whole texts, with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import fold_case
from moodwire.sources.tables import read_table


def exact_groups(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                 keep: Callable[[Column], Column] = F.min, carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, and
    the columns of `docs` that `carry` names.

    Texts are grouped by a 128-bit hash of the normalised text and, within a
    hash, by the bytes themselves, so a collision cannot join two texts. Equal
    texts shrink to one row per task before they are shuffled, however many
    there are. `keep` picks the id that stays, by default the smallest.

    A null text counts as empty. Rows that share an id stay or go together. A
    row without an id stays only if its whole group has none."""
    text = normalise(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select("doc_id", *carry, text.alias("content")).select(
        "doc_id", *carry, "content", F.unhex(F.md5("content")).alias("hash"), F.sha2("content", 256).alias("text_sha256"))
    groups = (rows.groupBy("hash", "text_sha256", "content")
              .agg(keep("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("content"))
    return rows.drop("content").join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *carry)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are equal but for the case of A to Z; the latest id stays."""
    return exact_groups(read_table(spark, tables_dir, "documents"), fold_case, F.max)


DUPLICATE_DOCUMENTS_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(content) AS text_sha256
FROM t WINDOW g AS (PARTITION BY content)
"""
