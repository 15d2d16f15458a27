"""The whole corpus pipeline on small corpora with odd rows and column names of its own."""

from __future__ import annotations

import random

import corpus_pipeline

from highwater.llm.shared import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _source string, size int, _kept_id long, _lost_id long, copies int"


def write(spark, folder: str, rows: list[tuple]) -> str:
    full = [(i, t, lang, s, len(t or ""), f"x{i}", s, 1, 7, 7, 0) for i, t, lang, s in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_documents_pass_all_stages(spark, scratch):
    pick = random.Random(6)
    vocabulary = [a + b + c for a in ("ba", "ko", "mi") for b in ("ra", "so", "tel", "vu") for c in ("n", "lum", "ri", "dex")]
    prose = {i: " ".join(pick.choices(vocabulary, k=pick.randint(60, 150))) for i in range(80)}
    rows = [(i, t, "en", f"s{i % 2}") for i, t in prose.items()]
    rows += [(100 + i, f"{prose[i]} end", "en", "s0") for i in range(10)]  # near copies of documents that stay
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, "too short", "en", "s1")]
    folder = write(spark, f"{scratch}/full", rows)
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), [c.split(" ")[0] for c in SCHEMA.split(", ")]
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
        assert docs.columns == columns or name == "packing"
    assert kept["quality rules"] == {*prose, *range(100, 110)}
    assert kept["near copies"] == kept["repeated passages"] == set(prose)
    assert kept["source mix"] == kept["packing"]


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, f"{scratch}/none", [])).count() == 0
