import math

import numpy as np
from pyspark.sql import functions as F

from loomix.llm import hard_negatives
from loomix.llm.cover_tree import HIGHEST, LOWEST, CoverTree, Windows, inner_products
from loomix.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, query string, id long, pivot string, first int, parts int"


def clustered(seed, n, width=8, groups=12, spread=0.05):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    return (centres[rng.integers(groups, size=n)] + spread * rng.normal(size=(n, width))) * rng.uniform(0.5, 2, size=(n, 1))


def brute_force(rows, every, positives, k, low, high):
    sound = sorted({(i, label, tuple(v)) for i, label, v in rows
                    if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)})
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in sound]
    out = []
    for i, label, v in whole:
        if i % every:
            continue
        others = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in whole if j != i)
        for score, j, _ in [x for x in others if x[2] == label][:positives]:
            fits = [x for x in others if x[2] != label and -low * score <= -100 * x[0] <= -high * score]
            out += [(i, j, rank, x[1], -score, -x[0]) for rank, x in enumerate(fits[:k], 1)]
    return sorted(out)


def check(spark, rows, every=5):
    table = spark.createDataFrame([(*row, "q", 1, "p", 2, 3) for row in rows], SCHEMA).repartition(3)
    found = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % every == 0, positives=3, k=4).collect()))
    assert found == brute_force(rows, every, 3, 4, 30, 90)
    return found


def odd_rows():
    rows = [(i, i * 7 % 4, v.tolist()) for i, v in enumerate(clustered(1, 260))]
    rows += [rows[0], rows[10], rows[11]]  # repeated
    rows += [(1000 + i, i % 3, rows[20][2]) for i in range(40)]  # ties
    rows += [(2000, None, [1.0] * 8), (2005, 1, None), (2010, 1, [1.0, None] * 4), (2015, 1, [math.nan] * 8), (2020, 1, [math.inf] * 8), (None, 1, [1.0] * 8)]
    rows += [(2025, 1, [0.0] * 8), (2030, 2, []), (2035, 0, [0.5, 1.0]), (2040, 1, [3e12] * 8), (2045, 2, [2e12] * 8)]
    return rows


def test_equal_to_comparing_all_rows(spark):
    assert len(check(spark, odd_rows())) > 300


def test_many_small_trees_and_batches(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_TREE", 3)
    monkeypatch.setattr(hard_negatives, "_FIRST", 4)
    monkeypatch.setattr(hard_negatives, "_BATCH_BYTES", 150_000)
    check(spark, odd_rows()[:150])


def test_no_rows_and_no_anchors(spark):
    assert check(spark, []) == []
    assert check(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []
    assert check(spark, [(5, 1, [1.0])]) == []


def test_nodes_cover_their_points_at_half_the_radius_of_their_parent():
    parts = np.floor(256 * clustered(2, 3000)).astype(np.int64)
    tree = CoverTree.build(np.arange(3000), np.zeros(3000, np.int64), parts)
    assert sorted(tree.ids) == list(range(3000)) and len(tree.nodes) > 12
    for i, (first, last, centre, radius, child, children) in enumerate(tree.nodes):
        assert first <= centre < last
        below = tree.nodes[child:child + children]
        assert all(below["radius"] <= radius / 2 + 1e-6)
        assert not children or [first, *below["last"]] == [*below["first"], last]
        lower, upper = tree.bounds(np.array([i]), parts[:20])
        scores = inner_products(parts[:20], tree.parts[first:last])
        assert (scores >= lower).all() and (scores <= upper).all()


def test_most_points_are_never_compared():
    parts = np.floor(256 * clustered(3, 4000, groups=40, spread=0.01)).astype(np.int64)
    tree = CoverTree.build(np.arange(4000), np.zeros(4000, np.int64), parts)
    some = np.arange(50)
    asked = Windows(some, np.zeros(50, np.int64), parts[:50], np.full((50, 1), LOWEST), np.full((50, 1), HIGHEST), alike=True, k=5)
    asked.search(tree)
    scores = inner_products(parts[:50], parts)
    scores[some, some] = LOWEST
    assert (asked.scores[:, 0] == np.sort(scores, axis=1)[:, :-6:-1]).all()
    assert asked.compared < 0.3 * scores.size


def test_inner_products_beyond_double_precision():
    a, b = np.array([[2 ** 40 + 1, 3], [5, 7]]), np.array([[2 ** 20 + 1, 1], [2 ** 50, 2], [1, 1]])
    assert inner_products(a, b).tolist() == [[min(sum(int(x) * int(y) for x, y in zip(r, c, strict=True)), HIGHEST) for c in b] for r in a]
