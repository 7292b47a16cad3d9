"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir). Its result is written before the next
one reads it, so a failed run resumes from the last table and a lost executor
repeats only its own tasks. All stages but the last return the documents that
they keep, with their columns and a unique key of each row, by which they decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.exact_dedup import exact_groups
from moodwire.llm.mixing import in_training_order, mix
from moodwire.llm.packing import pack_documents
from moodwire.llm.quality import score_quality
from moodwire.llm.shared import ROW_KEY, stored, with_keys, with_row_keys
from moodwire.llm.simhash import near_groups
from moodwire.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = with_row_keys(docs, renew=True)
    return with_keys(docs, score_quality(docs, read_table(spark, tables_dir, "labels"), carry=[ROW_KEY]).where("predicted = 1"))


def _first_rows(rows: DataFrame, group: str) -> DataFrame:
    """The row with the smallest id of each group; missing ids come last, and the row key settles ties."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    return rows.groupBy(group).agg(first.alias("first")).select(f"first.{ROW_KEY}")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of equal texts."""
    docs = with_row_keys(docs)
    return with_keys(docs, _first_rows(exact_groups(docs, carry=[ROW_KEY]).where("kept"), "text_sha256"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group with close fingerprints."""
    docs = with_row_keys(docs)
    groups = near_groups(docs.select(F.col(ROW_KEY).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    return with_keys(docs, _first_rows(docs.select("doc_id", ROW_KEY).join(groups, ROW_KEY), "component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out to meet each source's share, in training order."""
    docs = with_row_keys(docs)
    return in_training_order(docs, mix(docs), "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in which training sequence. Sequences
    follow the training order if the documents have a position in it."""
    return pack_documents(docs, order="position" if "position" in docs.columns else None)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, from the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
