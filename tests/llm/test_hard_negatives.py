"""Hard negatives against all pairs, and the bounds that spare some of them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import hard_negatives as mining


def _plain(rows, step, k=5):
    """Every result by comparing each anchor with all rows."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.array([[math.floor(256 * v) for v in r[1]] for r in rows], np.int64)
    found = set()
    for i in np.flatnonzero(ids % step == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:k]:
            near = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            found |= {tuple(map(int, (ids[i], ids[p], rank, ids[j], score[p], score[j]))) for rank, j in enumerate(near[:k], 1)}
    return found


def _rows(clusters: bool):
    """Made-up vectors, in clusters or not, with many equal ones, zero vectors and ties."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8)) * (3 if clusters else 0)
    x = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * (0.1 if clusters else 1)
    x[rng.random(900) < 0.3] = x[5]
    x[[20, 40, 41]] = 0
    return [(i, x[i].astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(900)]


@pytest.mark.parametrize("clusters", [True, False])
def test_mine_equals_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr(mining, "GROUP", 200)
    monkeypatch.setattr(mining, "PIECE", 16)
    rows = _rows(clusters)
    odd = [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [1.0, None, *[0.0] * 6], 1), (1030, [math.nan] * 8, 2), (1040, [math.inf] * 8, 0), (1050, [1.0], 1), (None, [1.0] * 8, 1), (1060, [1e30] * 8, 1), (1070, [], 1)]
    table = spark.createDataFrame([(*r, 0, "s") for r in [*rows, *odd, *rows[:50]]], "vec_id long, embedding array<float>, label int, part int, score string")
    got = mining.mine(table, F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = list(map(tuple, got.collect()))
    assert len(got) == len(set(got)) and set(got) == _plain(rows, 20)


def test_mine_nothing(spark):
    kind = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(20, [1.0, 2.0], 1)], [(20, [1.0, 2.0], 1), (21, [1.0, 2.0], 2)]):
        assert mining.mine(spark.createDataFrame(rows, kind), F.col("vec_id") % 20 == 0).collect() == []


def test_bounds_hold_and_spare_scores():
    rng = np.random.default_rng(1)
    x = np.round(np.concatenate([rng.normal(size=(60, 8)) + 9 * c for c in rng.normal(size=(8, 8))]) * 40).astype(np.int64)
    directions = mining.reference_directions(x.astype(float), 6)
    angles, norms = mining.angles_to(x, directions), np.linalg.norm(x, axis=1)
    narrow = 0
    for at in range(0, len(x), 20):
        piece = slice(at, at + 20)
        least, most = mining.score_bounds(angles, norms, angles[piece], norms[piece])
        scores = x @ x[piece].T
        assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()
        narrow += np.count_nonzero(most < 0.8 * norms * norms[piece].max())
    assert narrow > len(x) * len(x) / 20 / 2  # most pieces can't hold scores near the top
