"""Merkle manifest against a plain recursion over small tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from highwater.llm.manifest import SPAN, folded_root, proof_digest, row_digest, with_proofs


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the digests beside its branch."""
    proofs, level, of = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(of):
            proofs[i] += [level[k] for k in (at - at % 2, at - at % 2 + 1) if k != at and k < len(level)]
            of[i] = at // 2
        level = [sha(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "de": 1, "en": SPAN, "fr": 2 * SPAN + 37, "é": 5}, {f"g{i}": 1 + i % 3 for i in range(SPAN + 5)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 10_007, lang, f"text {i}", "x") for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "id long, lang string, group string, `a.b` string")
    leaves = docs.withColumn("leaf", row_digest(F.col("id"), F.col("lang"), F.col("group")))
    proven = with_proofs(leaves, "lang", ["id"], "leaf")
    got = proven.select("id", "leaf", "subroot", "root", proof_digest(F.col("siblings")), folded_root(F.col("leaf"), F.col("siblings"))).collect()

    enc = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees, ids = [], []
    for g in groups:
        own = sorted(r for r in rows if r[1] == g)
        ids.append([r[0] for r in own])
        trees.append(([sha(*map(enc, r[:3])) for r in own], *plain_tree([sha(*map(enc, r[:3])) for r in own])))
    root, above = plain_tree([t[1] for t in trees])
    want = {
        i: (leaf, subroot, root, sha(*proof, *up), root)
        for own, (hashes, subroot, proofs), up in zip(ids, trees, above, strict=True)
        for i, leaf, proof in zip(own, hashes, proofs, strict=True)
    }
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    leaves = spark.range(9).select("id", F.lit("a").alias("g"), row_digest(F.col("id")).alias("leaf"))
    proven = with_proofs(leaves, "g", ["id"], "leaf")
    other = F.when(F.col("id") == 4, row_digest(F.lit(40))).otherwise(F.col("leaf"))
    assert [r["id"] for r in proven.where(folded_root(other, F.col("siblings")) != F.col("root")).collect()] == [4]


def test_repeated_rows_and_null_ids_are_leaves(spark):
    leaves = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a")], "id long, g string").withColumn("leaf", row_digest(F.col("id")))
    rows = with_proofs(leaves, "g", ["id"], "leaf").select("id", (folded_root(F.col("leaf"), F.col("siblings")) == F.col("root")).alias("ok")).collect()
    assert sorted(r["id"] is None for r in rows) == [False, True, True] and all(r["ok"] for r in rows)


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "id long, g string, leaf string")
    assert with_proofs(leaves, "g", ["id"], "leaf").count() == 0
