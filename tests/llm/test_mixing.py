"""Source mixing: every source near its target, on small tables and on invented ones with a few very long texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from highwater.llm.mixing import document_mix, mixed_corpus


def test_sources_meet_their_targets(spark, data_root):
    mix = document_mix(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))
    assert mix.where("copies > 2 or copies < 0").count() == 0
    sources = mix.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sources) == 20 and max(abs(r["taken"] / r["target"] - 1) for r in sources) < 0.01


def test_short_documents_make_up_for_long_ones(spark):
    pick = random.Random(1)
    sizes = [(s, n) for s in ("a", "b", None) for n in [*[pick.randint(1, 60) for _ in range(400)], 3_000, 2_500, 0]]
    docs = spark.createDataFrame([(i, "w " * n, s, "x", 1) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string, _source string, copies int")
    mix = document_mix(docs)
    sources = mix.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert {r["source"] for r in sources} == {"a", "b", None}
    assert all(abs(r["taken"] - r["target"]) <= 60 for r in sources)
    copies = {r["doc_id"]: r["copies"] for r in mix.collect()}
    assert copies == {r["doc_id"]: r["copies"] for r in document_mix(docs.repartition(5)).collect()}
    mixed = mixed_corpus(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(copies.values())


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(None, "a b", "s"), (None, "a b", "s"), (1, "c", "s")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert document_mix(docs).count() == len(rows)
