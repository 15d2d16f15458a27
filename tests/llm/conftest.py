"""Small corpora, made up for the tests, with odd rows: NULLs, empty and very long texts, repeats and extra columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, label string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    pick = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ba", "ko", "mi", "tel", "ru") for b in ("n", "ra", "so", "ti", "vex", "lum")]
    prose = lambda n: " ".join(pick.choice(vocabulary) + pick.choice(["", "", "", ",", "."]) for _ in range(n))
    out: dict[int, str | None] = {i: prose(pick.randint(1, 160)) for i in range(60)}
    for i in range(60, 100):  # near copies with a few words changed
        words = (out[i - 60] or "").split(" ")
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        out[i] = " ".join(words)
    for i in range(100, 115):  # short texts around the size where subsets are enumerated
        out[i] = " ".join(vocabulary[: 3 + i % 15])
    return out | {200: None, 201: "", 202: " \n\t ", 203: out[0], 204: prose(30_000), 205: "One\xa0word　apart", 206: "Ünï çödé 𝒳 words here"}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), 1, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)
