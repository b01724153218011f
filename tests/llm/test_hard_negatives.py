"""Hard negatives against brute force, on invented vectors with ties, repeats and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives


def _brute_force(rows, is_anchor):
    """Positives and negatives of every distinct anchor row, from all scores."""
    rows = [(i, label, tuple(math.floor(256 * np.float32(x)) for x in v)) for i, label, v in rows]
    out = []
    for anchor in {r for r in rows if is_anchor(r[0])}:
        others = list(rows)
        others.remove(anchor)
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], v)), i, label) for i, label, v in others if len(v) == len(anchor[2]))
        for score, positive, _ in [s for s in scored if s[2] == anchor[1]][:5]:
            fit = [s for s in scored if s[2] != anchor[1] and -30 * score <= -100 * s[0] <= -90 * score][:10]
            out += [(anchor[0], positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12)) * 0.4
    made = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=12) * 0.1).tolist()) for i in range(1500)]
    made += [(2000 + i, i % 3, made[40][2]) for i in range(900)]  # one very common vector
    return made + [made[40], made[40], made[41], (5, 1, [0.5, 0.5]), (7000, 1, [0.5, 0.25]), (7001, 2, [0.25, 0.25]), (7040, 1, [0.0] * 12)]


def test_matches_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 40)
    odd = [(None, 1, [1.0] * 12), (40, None, [1.0] * 12), (80, 1, None), (120, 1, []), (160, 1, [math.nan] * 12), (200, 1, [None] * 12), (240, 1, [math.inf] * 12)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<float>, score int").repartition(5)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 40 == 0).collect()
    assert sorted(map(tuple, got)) == _brute_force(rows, lambda i: i % 40 == 0)


def test_tree_bounds_hold_and_skip_nodes(rows):
    full = [r for r in rows if len(r[2]) == 12]
    vectors = np.floor(256 * np.array([r[2] for r in full])).astype(np.int64)
    tree = hard_negatives.CoverTree.build(np.array([r[0] for r in full]), np.array([r[1] for r in full]), vectors)
    queries = vectors[::100].astype(float)
    low, high = tree.bounds(queries)
    assert sorted(tree.ids.tolist()) == sorted(r[0] for r in full) and len(tree.runs) > 3
    for node, (first, last) in enumerate(tree.runs):
        scores = queries @ tree.vectors[first:last].T.astype(float)
        assert (scores.min(1) >= low[:, node]).all() and (scores.max(1) <= high[:, node]).all()
    leaves = [k for k, below in enumerate(tree.children) if not below]
    assert any(high[q, k] < np.sort(tree.vectors @ queries[q])[-10] for q in range(len(queries)) for k in leaves)


def test_no_anchor_and_no_rows(spark):
    frame = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    for data in (frame, frame.where("false")):
        assert hard_negatives.mine_hard_negatives(data, F.col("vec_id") == 100).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, F.col("vec_id") == 1).count() == 0  # no positive
