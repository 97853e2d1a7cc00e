"""Whitened vectors against a plain calculation, exact deviations and odd vectors."""

import math

import numpy as np
import pytest

from hirestack.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, name string, x string, weight string, id string"


def vectors(spark, rows):
    """(vec_id, embedding) rows, with extra columns named like inner ones."""
    return spark.createDataFrame([(i, v, 1, "x", "x", "x", "x") for i, v in rows], SCHEMA)


def some_vectors():
    values = np.random.default_rng(4).normal(size=(300, 6)) @ np.diag([1, .8, .5, .4, .3, .2])
    return [(i, [float(c) for c in np.float32(v)]) for i, v in enumerate(values)]


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_a_plain_calculation(spark, count_copies):
    own = some_vectors()
    rows = own + [(1000 + i, own[0][1]) for i in range(150)] + [(None, own[1][1]), (2, own[2][1])]
    odd = [(2000, None), (2001, []), (2002, [None] * 6), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [1.0] * 3)]
    got = whitening.whiten(vectors(spark, rows + odd), components=4, count_copies=count_copies).collect()
    assert sorted(str(r["vec_id"]) for r in got) == sorted(str(i) for i, _ in rows)
    x = {i: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for i, v in rows}
    fitted = np.array([np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for _, v in rows])
    fitted = fitted if count_copies else np.unique(fitted, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    signs = None
    for row in got:
        want = (x[row["vec_id"]] - sums / n) @ axes[:, :4] / np.sqrt(variance[:4])
        signs = np.sign(want * row["whitened"]) if signs is None else signs
        assert np.allclose(signs * row["whitened"], want, atol=1e-9) and row["n"] == n
        assert row["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[row["vec_id"]], sums))
        assert np.allclose(row["explained"], variance[:4] / variance.sum()) and row["identity_error"] < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = whitening.whiten(vectors(spark, [(i, [0.5, -0.5]) for i in range(5)])).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(5, 0, [])] * 5
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, None)])).count() == 0


def test_large_deviations_are_exact_or_null():
    x = np.array([[1, 5], [3, 5]], np.int64)
    assert whitening.deviations(x, 2, np.array([4, 10])) == [4, 4]
    assert whitening.deviations(x, 1 << 40, np.array([2 << 40, 5 << 40])) == [None, None]
    assert whitening.deviations(x, 1 << 31, np.array([2 << 31, 5 << 31])) == [1 << 62, 1 << 62]
