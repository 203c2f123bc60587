"""Vector operators against brute force on small tables with odd rows."""

import numpy as np
import pytest

from geoharbor.llm import vector_dedup, vector_search
from geoharbor.llm import vectors as vec


def table(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(1500, 16))
    rows[200:260] = rows[200] + rng.normal(0, 0.05, (60, 16))
    rows[300:320] = rows[300]
    data = [(i, v.tolist(), i % 3) for i, v in enumerate(rows)]
    data += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [None] + [1.0] * 15, 1), (2003, [float("nan")] * 16, 1), (2004, rows[5].tolist(), None)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), rows


@pytest.mark.parametrize("block, cell", [(1024, 1000), (40, 60)])
def test_near_duplicates_within_labels(spark, monkeypatch, block, cell):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", cell)
    vectors, rows = table(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(1500)[:, None] % 3 == np.arange(1500) % 3)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vector_dedup.link_vectors(vectors).collect()}
    assert len(found) == 1505
    assert [found[i].n_links for i in range(1500)] == linked.sum(1).tolist()
    for i in range(1500):
        for j in np.flatnonzero(linked[i]).tolist():
            assert found[i].component_id == found[j].component_id <= i
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2000, 2005))


def test_cells_keep_every_link_of_vectors_near_a_subspace():
    rng = np.random.default_rng(8)
    rows = vec.unit(rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 64)) + rng.normal(0, 0.05, (3000, 64)))
    a, b = np.nonzero(np.triu(rows @ rows.T >= 0.93, 1))
    for nearest, least in ((None, 1), (8, 0.99)):
        row, cell, own = vector_dedup.cells_of(rows, vec.centres(rows, 13), 0.93, nearest)
        member, home = np.zeros((3000, 13), bool), np.zeros(3000, int)
        member[row, cell], home[row[own]] = True, cell[own]
        across = home[a] != home[b]
        assert across.sum() > 1000
        assert (member[a, home[b]] | member[b, home[a]])[across].mean() >= least
        assert nearest is None or member.sum(1).max() <= nearest + 1


def test_search_recall_and_order(spark):
    vectors, rows = table(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    by = {}
    for r in found:
        by.setdefault(r.query_id, []).append(r)
    hits = total = 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(1500), -near))[:5]
        hits, total = hits + len({r.vec_id for r in by[q]} & set(best.tolist())), total + 5
        assert [r.rank for r in by[q]] == [1, 2, 3, 4, 5] and all(r.vec_id != q for r in by[q])
    assert hits >= 0.9 * total and 2000 not in by


def test_remote_queries_get_all_their_results_and_finite_scores(spark):
    rng = np.random.default_rng(6)
    rows = np.abs(rng.normal(size=(2500, 8))) + 1
    rows[:3] = [[-1.0] * 7 + [x] for x in (-1, -1.01, -1.02)]    # far from all others
    rows[3] = rows[4] * 1e-200
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id < 4")).collect()
    assert sorted((r.query_id, r.rank) for r in found) == [(q, k) for q in range(4) for k in range(1, 6)]
    assert {r.vec_id for r in found if r.query_id == 0 and r.rank < 3} == {1, 2}
    assert all(abs(r.score) <= 1 + 1e-12 for r in found)
    assert abs(next(r.score for r in found if r.query_id == 3 and r.vec_id == 4) - 1) < 1e-12


def test_empty_tables(spark):
    vectors = table(spark)[0].where("vec_id < 0")
    assert vector_search.nearest(vectors, vectors).count() == 0
    assert vector_dedup.link_vectors(vectors).count() == 0
