"""Whitening against a plain computation on small tables with odd rows."""

import numpy as np
import pytest

from geoharbor.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def plain(rows):
    steps = np.floor(1024 * np.array(rows)) + 100_000
    n, far = len(steps), steps - steps.mean(0)
    spreads, directions = np.linalg.eigh(far.T @ far / n)
    whole = steps.astype(int)
    return ((n * whole - whole.sum(0)) ** 2).sum(1), far @ directions[:, ::-1] / np.sqrt(spreads[::-1]), spreads[::-1] / spreads.sum()


def test_equals_a_plain_computation_and_leaves_odd_vectors_out(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).tolist()
    rows += [rows[0]] * 30 + [[0.0] * 12]
    odd = [None, [], [1.0], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + odd)], SCHEMA)
    found = whitening.whiten(table).orderBy("vec_id", "component").toPandas()
    deviation, white, explained = plain(rows)
    assert found.vec_id.tolist() == [i for i in range(len(rows)) for _ in range(8)]
    assert found.component.tolist() == list(range(1, 9)) * len(rows) and set(found.n) == {len(rows)}
    assert [int(x) for x in found.deviation[::8]] == deviation.tolist()
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 8)), np.abs(white[:, :8]), atol=1e-8)
    assert np.allclose(found.explained[:8], explained[:8]) and found.identity_error.max() < 1e-9


def test_totals_stay_exact_beyond_the_range_of_a_long():
    values = np.array([[2 ** 40, 3], [-2 ** 40, 4]])
    assert whitening.exact_square_sums(values).tolist() == [2 ** 81, 25]


@pytest.mark.parametrize("rows", [[[2.0, 5.0]], [[2.0, 5.0]] * 9])
def test_equal_vectors_have_no_directions(spark, rows):
    table = spark.createDataFrame([(1, v, None) for v in rows], SCHEMA)
    found = whitening.whiten(table).collect()
    assert len(found) == 2 * len(rows)
    assert all(r.whitened is None and r.deviation == 0 and r.identity_error == 0 for r in found)


def test_empty_table(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
