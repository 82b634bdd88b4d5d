"""Nearest vectors and hard negatives against plain sorting of all scores, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsignal.llm import neighbours, vectors
from rxsignal.llm.negatives import hard_negatives, strassen

ROWS = "vec_id long, embedding array<float>, label int, SCORE string"


@pytest.fixture(scope="module")
def table(spark):
    """Clusters, equal vectors, one of another length, rows that take no part, and a repeated id."""
    r = random.Random(2)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + r.gauss(0, 0.2) for c in centres[i % 5]], i % 3) for i in range(300)]
    rows += [(i, [0.5] * 6, 1) for i in range(300, 340)] + [(340, [1.0, 2.0], 0), (341, [], 1), (342, [0.0] * 6, 2), (343, [3.0] * 9, None)]
    rows += [(350, None, 1), (360, [1.0, None], 1), (370, [math.nan], 1), (380, [math.inf, 1.0], 1), (7, [-9.0] * 6, 0), (None, [1.0], 1)]
    return spark.createDataFrame([(*row, "old") for row in rows], ROWS)


def usable(table, scale, with_label=False):
    found = {}
    for r in table.collect():
        if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding) and not (with_label and r.label is None):
            found[r.vec_id] = max(found.get(r.vec_id, ([], -1)), ([math.floor(scale * x) for x in r.embedding], r.label))
    return found


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("pivots, queries", [(128, 8192), (3, 4), (1, 8192)])
def test_nearest_equal_a_full_sort(table, monkeypatch, pivots, queries):
    monkeypatch.setattr(neighbours, "PIVOTS", pivots)
    monkeypatch.setattr(neighbours, "QUERIES", queries)
    rows = usable(table, 64)
    expected = {}
    for q in rows:
        if q % 10 == 0:
            best = sorted((-product(rows[q][0], v), i) for i, (v, _) in rows.items() if i != q)[:7]
            expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    all_rows = vectors.whole_vectors(table, "vec_id", "embedding", 64)
    found = neighbours.nearest_by_product(all_rows, all_rows.filter("vec_id % 10 = 0"), 7)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()} == expected


def test_cells_out_of_reach_are_left_out():
    """Two far groups of points: queries of one don't need the other."""
    points = np.array([[100.0, 0], [0, 100]])
    pivots = neighbours.Pivots(points, 10000.0)
    assert neighbours._needed(pivots, 1, {0: 1.0}, {0: 1.0, 1: 1.0}, [(0, 0.0), (0, 0.5), (1, 0.0)]) == {0: [0]}
    assert neighbours._needed(pivots, 1, {0: 1.0}, {0: 1.0, 1: 1.0}, [(0, 0.0), (1, 0.0)]) == {0: [0, 1]}


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (129, 65, 257), (5, 0, 3)])
def test_strassen_is_exact(shape):
    r = np.random.default_rng(1)
    a, b = r.integers(-2**26, 2**26, shape[:2]), r.integers(-2**26, 2**26, shape[1:])
    assert (strassen(a, b) == a @ b).all()


def test_hard_negatives_equal_a_full_sort(table):
    rows = usable(table, 64, True)
    expected = set()
    for a in rows:
        if a % 10 == 0:
            order = sorted((-product(rows[a][0], v), i) for i, (v, _) in rows.items() if i != a)
            for s, p in [(s, i) for s, i in order if rows[i][1] == rows[a][1]][:5]:
                fit = [(n, i) for n, i in order if rows[i][1] != rows[a][1] and 30 * -s <= 100 * -n <= 90 * -s][:10]
                expected |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fit, 1)}
    labelled = vectors.whole_vectors(table.filter("label is not null"), "vec_id", "embedding", 64, label=F.col("label"))
    found = hard_negatives(labelled, labelled.filter("vec_id % 10 = 0"))
    assert len(expected) > 300 and set(map(tuple, found.collect())) == expected


def test_no_vectors(table):
    none = vectors.whole_vectors(table.filter("vec_id = 350"), "vec_id", "embedding", 64, label=F.col("label"))
    some = vectors.whole_vectors(table, "vec_id", "embedding", 64, label=F.col("label"))
    for rows, queries in ((none, none), (none, some), (some, none)):
        assert neighbours.nearest_by_product(rows, queries).count() == 0 and hard_negatives(rows, queries).count() == 0
