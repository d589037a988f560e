"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import hard_negatives


def by_comparison(rows, positives=5, negatives=3):
    """Results of comparing everything, for rows of (key, label, vector of whole numbers)."""
    out = set()
    for key, label, vector in rows:
        if key % 10:
            continue
        ranked = sorted((-int(np.dot(vector, v)), k, own == label) for k, own, v in rows if k != key)
        for score, positive, _ in [r for r in ranked if r[2]][:positives]:
            fitting = [r for r in ranked if not r[2] and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out |= {(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fitting[:negatives], 1)}
    return out


@pytest.fixture
def rows():
    random = np.random.default_rng(3)
    centres = random.integers(-40, 40, (6, 12))
    made = [(i, int(random.integers(3)), (centres[i % 6] + random.integers(-9, 9, 12)).tolist()) for i in range(500)]
    # Many equal vectors, one label on its own, and a zero vector.
    made += [(i, i % 2, centres[0].tolist()) for i in range(500, 900)]
    return made + [(1000, 9, centres[1].tolist()), (1010, 1, [0] * 12)]


def test_mined_rows_equal_a_full_comparison(spark, rows, monkeypatch):
    # Small limits, so that the tree has several levels and leaves several blocks.
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    data = [(i, label, [float(x) for x in v], "x") for i, label, v in rows]
    data += [(i, label, [float(x) for x in v], "x") for i, label, v in rows[:3]]  # repeated rows
    data += [(None, 1, data[0][2], "x"), (2000, None, data[0][2], "x"), (2010, 1, None, "x"), (2020, 1, [1.0], "x"),
             (2030, 1, [float("nan")] * 12, "x"), (2040, 1, [None] * 12, "x"), (2050, 1, [float("inf")] * 12, "x")]
    table = spark.createDataFrame(data, "vec_id long, label int, embedding array<double>, rank string").repartition(5)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(by_comparison(rows))
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table.where("vec_id = 0"), F.lit(True)).count() == 0


def test_tree_leaves_out_only_leaves_without_results():
    random = np.random.default_rng(4)
    vectors = random.standard_normal((20, 8))[random.integers(20, size=4000)] * 9 + random.standard_normal((4000, 8))
    tree = hard_negatives.Tree(vectors[:1000], np.linalg.norm(vectors, axis=1).max(), 50)
    leaf = tree.leaf_of(vectors, tree.ranges)
    anchors = vectors[:40]
    scores = anchors @ vectors.T
    most = np.sort(scores, axis=1)[:, -20]
    least = np.sort(scores, axis=1)[:, -60]
    needed = tree.needed(anchors, least, most)
    inside = (scores >= least[:, None]) & (scores <= most[:, None])
    for anchor, row in np.argwhere(inside):
        assert needed[anchor, leaf[row]]
    assert needed.mean() < 0.5
