"""Near copies by signatures: every pair within the distance is found, and components equal brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from highwater.llm import signatures
from highwater.llm.signatures import SYMBOLS, largest_distance, near_copies
from tests.llm.test_links import brute_force


@pytest.mark.parametrize("block", [signatures.BLOCK, 2])
def test_components_match_brute_force(docs, texts, block, monkeypatch):
    monkeypatch.setattr(signatures, "BLOCK", block)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies(docs).collect()}
    assert got == {i: (n, group, i == group) for i, (n, group) in brute_force(texts, words=5).items()}


def test_signatures_within_the_distance_meet():
    distance, pick = largest_distance(85), np.random.default_rng(2)
    base = pick.integers(0, 1 << 16, SYMBOLS, np.uint16)
    rows = [base]
    for _ in range(300):
        other = base.copy()
        other[pick.choice(SYMBOLS, distance, replace=False)] ^= np.uint16(1)
        rows.append(other)
    batch = pd.DataFrame({"doc_id": range(len(rows)), "places": [r.tobytes() for r in rows]})
    filed = next(signatures._filed([batch], distance))
    own = set(filed.loc[filed["doc_id"] == 0, "key"])
    assert filed[filed["key"].isin(own)]["doc_id"].nunique() == len(rows)


def test_links_only_reachable_over_others_are_kept(spark):
    # Each text differs from the next in two of 100 words, so the far ends are no link themselves.
    words = [f"w{i}" for i in range(100)]
    texts = {k: " ".join([f"x{i}" if i < 2 * k else w for i, w in enumerate(words)]) for k in range(12)}
    docs = spark.createDataFrame([(20 - k, t) for k, t in texts.items()], "doc_id long, text string")
    assert {r["component_id"] for r in near_copies(docs).collect()} == {9}


def test_empty_table(docs):
    assert near_copies(docs.limit(0)).count() == 0
