"""Hard negatives and whitening against plain loops over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, x array<long>, score string, squared string"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "kept out", "too") for row in rows], SCHEMA)


def mined_by_loops(rows, every, positives=5, negatives=3):
    rows = [(i, label, x) for i, label, x in rows if None not in (i, label, x)]
    found = []
    for anchor, own, x in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, label) for i, label, y in rows)
        for s, p, _ in [r for r in scored if r[2] == own and r[1] != anchor][:positives]:
            hard = [r for r in scored if r[2] != own and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            found += [(anchor, p, k + 1, r[1], -s, -r[0]) for k, r in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("spread, block_entries", [(5, 1 << 23), (60, 400), (400_000_000, 1 << 23)])
def test_hard_negatives_equal_plain_loops(spark, monkeypatch, spread, block_entries):
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", block_entries)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread // 2, spread // 2, (6, 8)) // 2
    rows = [(k, int(k % 3), (centres[rng.integers(6)] + rng.integers(-spread // 4 - 1, spread // 4 + 1, 8)).tolist())
            for k in range(300)]
    rows += [(1000 + k, k % 2, rows[0][2]) for k in range(80)]  # one very common vector
    rows += [(2000, 1, [0] * 8), (2001, None, rows[1][2]), (2002, 1, None), (None, 1, rows[1][2])]
    got = hard_negatives.mine_negatives(vectors(spark, rows), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == mined_by_loops(rows, 20)


def test_hard_negatives_of_few_or_no_rows(spark):
    every = F.col("vec_id") >= 0
    assert hard_negatives.mine_negatives(vectors(spark, []), every).count() == 0
    assert hard_negatives.mine_negatives(vectors(spark, [(1, 1, [3, 4])]), every).count() == 0
    # A positive scoring 0 has negatives scoring 0 only, and one scoring less has none.
    rows = [(0, 1, [2, 0]), (1, 1, [0, 5]), (2, 2, [0, 7]), (3, 2, [1, 0]), (4, 3, [-1, 0])]
    got = hard_negatives.mine_negatives(vectors(spark, rows), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 0, 0)]


def test_whole_vectors_leave_out_what_is_not_a_number(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.26]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [1.0, float("-inf")]),
                                  (5, None), (6, []), (7, [1.0, 2.0]), (8, [1.0])], "vec_id long, v array<float>")
    got = whitening.usable_vectors(rows, "vec_id", whitening.whole_vectors(F.col("v"), 4, 100))
    assert {r["vec_id"]: r["x"] for r in got.collect()} == {1: [102, 98], 7: [104, 108]}


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(k, row.tolist()) for k, row in enumerate(x)] + [(500 + k, x[0].tolist()) for k in range(300)]
    got = whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, x array<long>").repartition(7), 4)
    found = {(r["vec_id"], r["component"]): r for r in got.collect()}
    assert len(found) == 700 * 4
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(axis=0)
    covariance = np.cov(np.unique(x, axis=0).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for k in range(1, 5):
        own = np.array([found[i, k]["whitened"] for i in range(400)])
        want = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.abs(own * np.sign(own[0] * want[0]) - want).max() < 1e-8
        assert abs(found[0, k]["explained"] - values[-k] / values.sum()) < 1e-12
    first = found[500, 1]
    assert first["n"] == n and first["identity_error"] < 1e-12
    assert first["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[0], sums))


def test_whitening_without_rows_or_spread(spark):
    schema = "vec_id long, x array<long>"
    assert whitening.whitened_components(spark.createDataFrame([], schema), 3).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema), 3).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 7]) for k in range(9)], schema)
    assert {r["component"] for r in whitening.whitened_components(line, 3).collect()} == {1}
    far = spark.createDataFrame([(k, [k * 10 ** 10, k]) for k in range(3)], schema)
    assert {r["deviation"] for r in whitening.whitened_components(far, 1).collect()} == {None, 0}


@pytest.mark.parametrize("values", [
    np.arange(1, 41) / 7, np.ones(9), np.r_[1.0, np.zeros(7)], np.r_[3 + 1e-12 * np.arange(6), 2 + 1e-7 * np.arange(6), 1e-9],
    3 + 1e-6 * np.arange(20) ** 2])
def test_eigenvectors_of_clustered_values_are_exact(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size
    assert np.abs(axes.T @ axes - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * size
