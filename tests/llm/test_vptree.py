"""Nearest neighbours against all distances."""

import numpy as np
import pytest

from tabforge.llm import vptree
from tabforge.llm.vptree import nearest_neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16)) * 4
    rows = [(i, (centres[i % 20] + rng.normal(size=16)).astype(np.float32).tolist()) for i in range(3000)]
    # A vector that a third of the rows share, and rows that take no part.
    rows += [(i, rows[7][1]) for i in range(3000, 4500)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("inf")], [1.0] * 3, [2.0] * 3]
    return rows + [(5000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1]), rows[3]]


@pytest.fixture
def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("shard", [500, 20_000])
def test_factor_one_is_exact(frame, vectors, monkeypatch, shard):
    monkeypatch.setattr(vptree, "VECTORS_PER_SHARD", shard)
    got = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 100 = 0 or vec_id >= 5000")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    real = {i: np.array(v) for i, v in vectors if i is not None and i < 5000}
    ids, points = np.array(sorted(real)), np.array([real[i] for i in sorted(real)])
    for q in range(0, 4500, 100):
        away = np.sqrt(((points - real[q]) ** 2).sum(1))
        away[ids == q] = np.inf
        order = np.lexsort((ids, away))[:10]
        assert [got[q][k][0] for k in range(1, 11)] == ids[order].tolist()
        assert [got[q][k][1] for k in range(1, 11)] == pytest.approx(away[order].tolist(), abs=1e-12)
    assert got[5006] == {1: (5007, pytest.approx(3**0.5))}
    assert set(got) == {*range(0, 4500, 100), 5006, 5007}


def test_relaxed_search_misses_little(frame):
    queries = frame.where("vec_id % 50 = 0 and vec_id < 3000")
    pairs = lambda relax: {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, queries, relax=relax).collect()}
    exact = pairs(1.0)
    assert len(exact & pairs(1.3)) >= 0.9 * len(exact)


def test_empty_tables(frame):
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
    assert nearest_neighbours(frame, frame.limit(0)).count() == 0
