"""Outlier distances against a plain numpy version, and as groups grow."""

from __future__ import annotations

import numpy as np

from highwater.llm.quality import CORE_SHARE, PRIOR_ROWS, SPREAD_FLOORS, STEPS, judged_documents, robust_distances

SCHEMA = "doc_id long, _lang_group long, _group long, " + ", ".join(f"{a} double" for a in SPREAD_FLOORS)


def invented(sizes: dict[tuple[int, int], int], seed: int = 2) -> np.ndarray:
    """Rows of (lang, group, statistics): every group has its own centre, and one row in ten lies far off."""
    draw, rows = np.random.default_rng(seed), []
    for (lang, group), n in sizes.items():
        values = draw.normal(lang + 0.3 * group, 1.0, (n, 4)) + 12 * (draw.random((n, 1)) < 0.1)
        rows += [(lang, group, *v) for v in values]
    return np.array(rows)


def distances(spark, rows: np.ndarray) -> np.ndarray:
    made = spark.createDataFrame([(i, int(r[0]), int(r[1]), *map(float, r[2:])) for i, r in enumerate(rows)], SCHEMA)
    return np.array([r["distance"] for r in robust_distances(made).orderBy("doc_id").collect()])


def plain_distances(rows: np.ndarray) -> np.ndarray:
    lang, group, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    floors = np.array(list(SPREAD_FLOORS.values()))
    at_rank = lambda v, share: np.sort(v, axis=0)[int(np.ceil(share * len(v))) - 1]
    toward = lambda own, n, prior: (n * own + PRIOR_ROWS * prior) / (n + PRIOR_ROWS)

    def with_prior(core, figure):
        own = {g: (lang[group == g][0], (core & (group == g)).sum(), figure(x[core & (group == g)])) for g in np.unique(group)}
        pool = lambda some: sum(n * v for _, n, v in some) / sum(n for _, n, _ in some)
        top, out = pool(own.values()), {}
        for g, (of, n, v) in own.items():
            same = [o for o in own.values() if o[0] == of]
            out[g] = toward(v, n, toward(pool(same), sum(o[1] for o in same), top))
        return out

    centre = with_prior(np.ones(len(x), bool), lambda v: at_rank(v, 0.5))
    far = np.array([(((v - centre[g]) / floors) ** 2).sum() for g, v in zip(group, x, strict=True)])
    for _ in range(STEPS):
        core = np.array([f <= at_rank(far[group == g], CORE_SHARE) for g, f in zip(group, far, strict=True)])
        moments = with_prior(core, lambda v: np.vstack([v.mean(axis=0), v.T @ v / len(v)]))
        for g, m in moments.items():
            spread = m[1:] - np.outer(m[0], m[0])
            off = x[group == g] - m[0]
            # The floors are added along the diagonal of the factorisation, one statistic after the other.
            lower = np.zeros((4, 4))
            for i in range(4):
                for j in range(i):
                    lower[i, j] = (spread[i, j] - lower[i, :j] @ lower[j, :j]) / lower[j, j]
                lower[i, i] = np.sqrt(max(spread[i, i] - lower[i, :i] @ lower[i, :i], 0) + floors[i] ** 2)
            far[group == g] = (np.linalg.solve(lower, off.T) ** 2).sum(axis=0)
    return far


def test_distances_match_a_plain_version(spark):
    rows = invented({(0, 1): 400, (0, 2): 37, (0, 3): 1, (1, 4): 210, (2, 5): 2})
    np.testing.assert_allclose(distances(spark, rows), plain_distances(rows), rtol=1e-6)


def test_one_more_row_barely_moves_a_group(spark):
    rows = invented({(0, 1): 900, (0, 2): 199})
    more = np.vstack([rows, [0, 2, *rows[rows[:, 1] == 2][:, 2:].mean(axis=0)]])
    before, after = distances(spark, rows), distances(spark, more)[:-1]
    # An ordinary row has a distance of about 4; changes are taken relative to that for rows near the centre.
    assert (np.abs(after - before) / np.maximum(before, 4)).max() < 0.05


def test_no_documents(spark):
    assert judged_documents(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
