"""Nearest vectors and whitened vectors against exact computations."""

import numpy as np
import pytest

from logwarden.llm.pruned_graph import nearest_neighbours
from logwarden.llm.queries import whitened_rows
from logwarden.llm.whitening import fit_whitening, leading_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(ids, v, query, count=10):
    far = np.sqrt(((v - v[ids == query][0]) ** 2).sum(1))
    order = np.lexsort((ids, far))
    return [(int(ids[i]), float(far[i])) for i in order if ids[i] != query][:count]


def test_neighbours_reach_recall_of_brute_force(spark):
    rng = np.random.default_rng(4)
    v = np.concatenate([rng.normal(size=(3000, 16)), rng.normal(size=(1, 16)).repeat(1500, 0),
                        rng.normal(size=(30, 16))[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 16)) * 0.1]).astype(np.float32)
    ids = rng.permutation(len(v)) * 3
    rows = [(int(i), x.tolist(), "x") for i, x in zip(ids, v)]
    odd = [(90_000, None, "x"), (90_003, [0.0] * 16, "x"), (90_006, [float("nan")] * 16, "x"), (None, [1.0] * 16, "x"),
           (90_009, [1.0, 2.0], "x"), (90_012, [1.0, 3.0], "x"), (90_012, [1.0, 3.0], "x"), (90_015, [None, 1.0], "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest_neighbours(table.where("vec_id % 60 = 0 or vec_id >= 90000"), table).toPandas()
    assert {tuple(r) for r in got[got.query_id >= 90_000].itertuples(index=False)} == {(90_009, 1, 90_012, 1.0), (90_012, 1, 90_009, 1.0)}
    hit, asked = 0, ids[ids % 60 == 0]
    for q in asked:
        near = got[got.query_id == q].sort_values("rank")
        true = brute_force(ids, v.astype(float), q)
        assert near["rank"].tolist() == list(range(1, 11))
        scores = dict(zip(near.vec_id, near.score))
        hit += sum(scores.get(i) == pytest.approx(far, abs=1e-12) for i, far in true)
        if true[-1][1] == 0:  # copies: the smallest ids come first
            assert list(scores) == [i for i, _ in true]
    assert hit >= 0.97 * 10 * len(asked)


def test_fewer_candidates_than_asked_for_and_empty_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.0, 1.0], "x"), (2, [1.0, 0.5], "x")], SCHEMA)
    got = nearest_neighbours(few.where("vec_id = 0"), few).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 2), (2, 1)]
    assert nearest_neighbours(few.where("false"), few).count() == 0
    assert nearest_neighbours(few, few.where("false")).count() == 0


@pytest.mark.parametrize("spectrum", [np.ones(30), np.r_[5.0, np.zeros(29)], np.r_[3.0, 3.0, 1.0, np.full(27, 0.999)],
                                      np.linspace(1, 2, 30), np.r_[1e9, np.linspace(1, 2, 29)], np.zeros(30)])
def test_leading_axes_of_hard_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(30, 30)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, axes = leading_axes(lambda block: matrix @ block, 30, 4)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:4], abs=1e-11 * max(spectrum.max(), 1))
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-11 * max(spectrum.max(), 1)
    assert np.abs(axes.T @ axes - np.eye(4)).max() < 1e-12


def test_whitened_rows_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(700, 20)) * np.linspace(300, 900, 20)).astype(np.int64) + 100_000
    got = whitened_rows(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, x array<long>, n string")).toPandas()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-9
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert got[got.vec_id == 0].explained.tolist() == pytest.approx((values[::-1][:8] / values.sum()).tolist())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {700}


def test_vectors_without_variance_and_odd_rows(spark):
    schema = "vec_id long, x array<long>, whitened string"
    assert whitened_rows(spark.createDataFrame([], schema)).count() == 0
    assert whitened_rows(spark.createDataFrame([(1, [5, 5], "x"), (2, [5, 5], "x")], schema)).count() == 0
    line = spark.createDataFrame([(1, [0, 5], "x"), (2, [2, 5], "x"), (None, [2, 5], "x"), (2, [0, 5], "x")], schema)
    assert sorted(abs(r.whitened) for r in whitened_rows(line).collect()) == pytest.approx([1.0] * 4)
    odd = spark.createDataFrame([(1, None, "x"), (2, [4], "x"), (3, [0, 5], "x")], schema)
    got = {r.vec_id: r.whitened for r in whiten(odd, "x", fit_whitening(line, "x")).collect()}
    assert got[1] is None and got[2] is None and abs(got[3][0]) == pytest.approx(1.0)
