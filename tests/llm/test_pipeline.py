"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from moodwire.llm import packing
from moodwire.llm.shared import ROW_KEY


def test_stages_decide_by_row(spark, tmp_path):
    rng = random.Random(5)
    one, two, three = (" ".join(rng.choices([f"w{i}" for i in range(900)], k=300)) for _ in range(3))
    junk = "$$$ ### " * 150
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (None, three), (None, three + " "), (None, junk)]
    learnt = [(100 + i, junk if i % 2 else " ".join(rng.choices(one.split(), k=300))) for i in range(40)]
    docs = spark.createDataFrame([(*r, "s") for r in rows + learnt], "doc_id long, text string, source string")
    docs = docs.withColumns({"row_key": F.lit(1), ROW_KEY: F.lit(1)})  # columns of the input are never taken for a key
    spark.createDataFrame([(i, int(t != junk)) for i, t in learnt], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def left(df):
        return sorted((r.doc_id or 0, r.text) for r in df.collect() if (r.doc_id or 0) < 100)
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert left(good) == sorted((i or 0, t) for i, t in rows[:-1])
    single = corpus_pipeline.drop_copies(spark, good, str(tmp_path))
    assert left(single) == sorted([(1, one), (0, two), (0, three), (0, three + " ")])
    apart = left(corpus_pipeline.drop_near_copies(spark, single, str(tmp_path)))
    assert [(i, t.strip()) for i, t in apart] == sorted([(1, one), (0, two), (0, three)])


def test_sequences_follow_the_training_order(spark, tmp_path):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, "word " * rng.randrange(100, 1500), "abc"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    rows = corpus_pipeline.pack_sequences(spark, mixed, str(tmp_path)).toPandas()
    assert len(rows) == mixed.count()
    filled = rows.groupby("sequence_id").agg(length=("length", "sum"), position=("position", "mean")).sort_index()
    assert filled["length"].max() <= 2048 and len(filled) <= 1.03 * rows["length"].sum() / 2048
    assert filled["position"].corr(filled["length"].reset_index().index.to_series(index=filled.index)) > 0.95


def test_packing_in_order_comes_near_the_bound(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(2048, rng.lognormal(6.8, 0.8, 20_000).astype(int) + 1)
    pieces = spark.createDataFrame([(i, 0, 0, int(n), 0, i / 20_000) for i, n in enumerate(lengths)], packing.PIECES + ", position double")
    rows = packing.pack_in_order(pieces).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")
    assert len(rows) == 20_000 and filled["length"].sum().max() <= 2048
    assert (filled["length"].cumsum() == rows["offset"] + rows["length"]).all()
    assert filled.ngroups <= 1.01 * packing.least_bins(lengths, 2048)
    assert np.corrcoef(rows["sequence_id"].rank(method="dense"), rows["position"])[0, 1] > 0.9
    assert packing.pack_in_order(pieces.limit(0)).count() == 0


def test_whole_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    # Made-up documents: null and empty texts, repeated rows, missing ids and sources, a column with a clashing name.
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (2, None, None), (None, "", "t"), (3, "word " * 3000, "s"), (None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("position", F.lit("x"))
    for name, part in (("odd", docs), ("empty", docs.limit(0))):
        part.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        got = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {r.doc_id for r in got} <= {1, 2, 3, None} and bool(got) == (name == "odd")
