"""Components of the n-gram Jaccard join against all pairs compared by brute force."""

from __future__ import annotations

import re

from corpus_pipeline import keep_one_of_near_copies
from highwater.llm.overlap_join import first_of_each_group, linked_documents


def brute_force(texts: dict[int, str | None], words: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for _ in range(len(texts)):
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
        if not changed:
            break
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_components_match_brute_force(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked_documents(docs).collect()}
    assert got == brute_force(texts)


def test_split_lists_lose_no_link(spark):
    # Made-up near copies: each replaces one word of a shared text, at a place of its own, and links with that text alone.
    words = [f"w{i}" for i in range(60)]
    copies = {i: " ".join([*words[:i], f"x{i}", *words[i + 1 :]]) for i in range(0, 60, 3)} | {90: " ".join(words[:40]), 91: None, 95: " ".join(words)}
    rows = spark.createDataFrame(list(copies.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked_documents(rows, list_part=7).collect()}
    assert got == brute_force(copies)
    assert got[57][1] == got[95][1] == 0


def test_one_document_of_each_group_stays(docs, texts):
    groups = {g for _, g in brute_force(texts).values()}
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == groups


def test_the_pipeline_drops_looser_near_copies(spark):
    # One of 50 words changed: 43 of 51 four-word shingles are shared (84%), and 41 of 51 five-word ones (80%).
    words = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:25], "other", *words[26:]])), (3, " ".join(words[:40]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in first_of_each_group(docs).collect()} == {1, 2, 3}
    assert {r["doc_id"] for r in keep_one_of_near_copies(spark, docs, "").collect()} == {1, 3}


def test_empty_table(docs):
    assert linked_documents(docs.limit(0)).count() == 0
