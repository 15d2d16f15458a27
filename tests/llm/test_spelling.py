"""Spelling forms against all pairs of words compared by brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from highwater.llm import spelling
from highwater.llm.spelling import letter_runs, near_words, spelling_forms


def one_edit(x: str, y: str) -> bool:
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y, strict=True)) == 1
    return len(y) == len(x) + 1 and any(y[:k] + y[k + 1 :] == x for k in range(len(y)))


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    pick = random.Random(3)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(7, 10))) for _ in range(500)}
    long = "ab" * 3_000
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaaa", "aaaaaaab", long, long + "a", "x" + long, long[:3_000] + "x" + long[3_001:]}
    return {w: pick.choice([1, 2, 2, 3, 25, 40, 500]) for w in sorted(words)}


@pytest.mark.parametrize("letters", [spelling.LETTERS, 30])
def test_near_words_match_brute_force(spark, counts, letters, monkeypatch):
    monkeypatch.setattr(spelling, "LETTERS", letters)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = Counter((r["word"], r["near"], r["near_n"]) for r in near_words(vocabulary, 7).collect())
    assert got == Counter((x, y, counts[y]) for x in counts for y in counts if one_edit(x, y))


def test_forms_and_roots_match_brute_force(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",)] * 5
    got = {r["word"]: tuple(r)[1:] for r in spelling_forms(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: f if f and kept[f] >= 10 * kept[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert any(form[w] and root(w) != form[w] for w in kept)


def test_runs_end_at_other_characters(spark):
    text = "Señores, ABCDEFG1 ÀBCDEFG short łabcdefgh aaaaaaa-bbbbbbb"
    df = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    got = [r[0] for r in df.select(letter_runs(F.col("text"), 7)).collect()]
    assert got == [["señores", "abcdefg", "Àbcdefg", "abcdefgh", "aaaaaaa", "bbbbbbb"], None, []]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
