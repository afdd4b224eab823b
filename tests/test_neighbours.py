"""Nearest vectors against a brute-force product, and neighbour predictions on a
hand-computed fixture."""

from __future__ import annotations

import numpy as np
import pytest

from shelfmark.operators import vectors
from shelfmark.operators.vectors import approx_nearest_vectors, block_grid, nearest_vectors, top_products


def _brute(vectors, k, centre=False):
    ids = [i for i, v in vectors if len(v) == 4]
    mat = np.array([v for _, v in vectors if len(v) == 4], dtype=float)
    if centre:
        mat = mat - mat.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(mat, axis=1)
    keep = norms > 0
    ids = [i for i, ok in zip(ids, keep) if ok]
    unit = mat[keep] / norms[keep][:, None]
    sims = unit @ unit.T
    out = {}
    for a, i in enumerate(ids):
        cand = sorted(((round(sims[a, b], 11), -j, j, sims[a, b]) for b, j in enumerate(ids) if j != i),
                      reverse=True)[:k]
        out[i] = [(j, s) for _, _, j, s in cand]
    return out


@pytest.mark.parametrize("measure", ["cosine", "pearson"])
def test_nearest_vectors_exact(spark, measure):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=4).round(2).tolist()) for i in range(1, 26)]
    vectors += [(26, vectors[0][1]), (27, [0.0, 0.0, 0.0, 0.0]), (28, [1.0, 2.0, 3.0]),
                (29, [5.0, 5.0, 5.0, 5.0])]
    df = spark.createDataFrame(vectors, "user_id long, features array<double>")
    got = {}
    for r in nearest_vectors(df, k=4, measure=measure, block_rows=4).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.neighbour_id, r.similarity))
    expected = _brute(vectors, 4, centre=(measure == "pearson"))
    assert set(got) == set(expected)
    for u in expected:
        assert [j for j, _ in got[u]] == [j for j, _ in expected[u]]
        assert [s for _, s in got[u]] == pytest.approx([s for _, s in expected[u]])


def test_top_products_pass_over_excluded_pairs(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])],
                                  "user_id long, features array<float>")
    items = spark.createDataFrame([(b, [float(b), float(10 - b)]) for b in range(1, 10)],
                                  "book_id long, features array<float>")
    # reader 1 has two of the best, one of them twice, and an unknown book; reader 3 has all but one
    excluded = spark.createDataFrame([(1, 9), (1, 9), (1, 7), (1, 99)] + [(3, b) for b in range(2, 10)],
                                     "user_id long, book_id int")

    def lists(**options):
        got = {}
        for r in top_products(users, items, 2, "user_id", "book_id", block_rows=2, **options).collect():
            got.setdefault(r.user_id, set()).add(r.book_id)
        return got

    assert lists() == {1: {9, 8}, 2: {1, 2}, 3: {9, 8}}
    assert lists(excluded=excluded) == {1: {8, 6}, 2: {1, 2}, 3: {1}}


def test_near_ties_keep_their_exact_order():
    rng = np.random.default_rng(5)
    ids = np.arange(300)
    # lengths differ by less than single precision can tell, beside a very long and an empty vector
    b = np.outer(1 + rng.permutation(300) * 1e-10, [3.0, 4.0]) * 1e30
    b[7], b[9] = [-1e36, 0.0], [0.0, 0.0]
    a = np.array([[0.6, 0.8], [1.2, 1.6], [0.0, 0.0]])
    barred = int(np.argmax(b[:, 0]))
    row, column, score = vectors._largest(a, b, ids, 3, (np.array([1]), np.array([barred])))
    for r, left_out in enumerate(([], [barred], [])):
        exact = a[r] @ b.T
        best = sorted(set(ids) - set(left_out), key=lambda i: (-exact[i], i))[:3]
        assert column[row == r].tolist() == best
        assert score[row == r] == pytest.approx(exact[best])


def test_vectors_travel_to_few_blocks():
    """100,000 vectors are copied for a few blocks only, a few queries make no more of them."""
    assert block_grid(100_000, 100_000, 65_536, 12) == (3, 4)
    assert block_grid(256, 100_000, 65_536, 12) == (1, 12)


def test_equal_vectors_and_long_lists(spark):
    """Copies of one vector list the smallest other ids, also where a block has very many scores."""
    df = spark.range(3000).selectExpr("id as user_id", "if(id % 3 = 0, array(1f, 0f), array(cast(id as float), 1f)) as features")
    near = nearest_vectors(df, k=3).where("user_id in (0, 3, 2997)").orderBy("user_id", "rank").collect()
    assert [r.neighbour_id for r in near] == [3, 6, 9, 0, 6, 9, 0, 3, 6]


def test_approximate_lists_find_most_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 4)))]
    df = spark.createDataFrame(vectors, "user_id long, features array<double>")
    got = {}
    for r in approx_nearest_vectors(df, k=10, block_rows=150).collect():
        got.setdefault(r.user_id, {})[r.neighbour_id] = r.similarity
    exact = {u: dict(near) for u, near in _brute(vectors, 10).items()}
    assert all(len(near) == 10 and u not in near for u, near in got.items()) and len(got) == 400
    assert np.mean([len(got[u].keys() & exact[u].keys()) / 10 for u in exact]) >= 0.9
    assert all(s == pytest.approx(exact[u][v]) for u in exact for v, s in got[u].items() if v in exact[u])


@pytest.fixture(scope="module")
def fixture_rows(spark):
    rows = [(1, 60, 5.0), (1, 61, 9.0), (1, 50, 7.0), (2, 50, 4.0), (2, 62, 6.0), (3, 50, 8.0)]
    return spark.createDataFrame(rows, "user_id long, book_id long, rate double")


@pytest.fixture(scope="module")
def fixture_neighbours(spark):
    return spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25)],
                                 "user_id long, neighbour_id long, similarity double")
