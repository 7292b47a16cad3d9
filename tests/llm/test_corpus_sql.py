"""Corpus queries against their reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from moodwire.llm import exact_dedup, topk


@pytest.mark.parametrize("query, sql, table", [
    (topk.nearest_vectors, topk.NEAREST_VECTORS_SQL, "embeddings"),
    (exact_dedup.duplicate_documents, exact_dedup.DUPLICATE_DOCUMENTS_SQL, "documents")])
def test_query_equals_sql(spark, data_root, query, sql, table):
    folder = f"{data_root}/sf0.01"
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        found = db.execute(sql)
        names, want = [c[0] for c in found.description], found.fetchall()
    assert sorted(map(tuple, query(spark, folder).select(*names).collect())) == sorted(want)
