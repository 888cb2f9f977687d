import math
import re

import numpy as np
import pytest

from loomix.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, query string, gap int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "q", 1) for i, v in rows], SCHEMA).repartition(3)


def exact(rows, query, k=10):
    sound = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    gaps = sorted((math.sqrt(((sound[query] - v) ** 2).sum()), i) for i, v in sound.items() if i != query)
    return gaps[:k]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(6000, 16)).astype(np.float32))]
    found = {}
    for r in nearest_neighbours(table(spark, rows)).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    hits = 0
    for query in range(0, 6000, 100):
        best = exact(rows, query)
        got = sorted(found[query])
        assert [r for r, _, _ in got] == list(range(1, 11)) and sorted((s, i) for _, s, i in got) == [(s, i) for _, s, i in got]
        hits += len({i for _, i in best} & {i for _, _, i in got})
    assert hits >= 0.9 * 600


def test_a_very_large_vector_leaves_the_others_right(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 8)).astype(np.float32))] + [(5001, [1e30] + [0.0] * 7)]
    found = {}
    for r in nearest_neighbours(table(spark, rows)).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len({i for _, i in exact(rows, query)} & found[query]) for query in range(0, 1500, 100))
    assert hits >= 0.9 * 150


def test_copies_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(0, 40)] + [(100, [3.0, 4.0]), (200, None), (300, [0.0, 0.0]), (400, [math.nan, 1.0]),
                                                        (500, [None, 1.0]), (600, []), (700, [math.inf, 1.0]), (800, [1.0, 2.0, 3.0])]
    found = {}
    for r in nearest_neighbours(table(spark, [*rows, rows[0]])).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {0, 100}
    assert sorted(found[0]) == [(i, i, 0.0) for i in range(1, 11)]
    assert [i for _, i, _ in sorted(found[100])] == list(range(10))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [2.0])]])
def test_few_rows(spark, rows):
    docs = table(spark, [(5, [1.0]), *rows]).where("vec_id != 5")
    assert [(r.query_id, r.vec_id, r.score) for r in nearest_neighbours(docs).collect()] == ([(0, 1, 1.0)] if len(rows) == 2 else [])


def test_size_estimates_stay_small_in_a_long_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 8)).astype(np.float32))]
    estimate = nearest_neighbours(table(spark, rows))._jdf.queryExecution().optimizedPlan().stats().simpleString()
    digits = re.search(r"E\+(\d+)", estimate)
    assert digits is None or int(digits[1]) < 200
