"""Hard negatives against all inner products."""

import numpy as np
import pytest

from tabforge.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, score string, shard int"


def brute_force(rows, anchors):
    ids = sorted(rows)
    want = []
    for a in anchors:
        vector, label = rows[a]
        scores = {i: int(np.dot(vector, rows[i][0])) for i in ids if len(rows[i][0]) == len(vector)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if i != a and rows[i][1] == label][:5]:
            near = [i for i in ranked if rows[i][1] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(near, 1)]
    return sorted(want)


@pytest.mark.parametrize("spread", [3, 200])
def test_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "BUCKET_VECTORS", 40)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 30)
    rng = np.random.default_rng(5)
    centres = rng.integers(-spread, spread + 1, (6, 8))
    rows = {}
    for i in range(900):
        c = int(rng.integers(6))
        vector = centres[c] * rng.integers(1, 4) + rng.integers(-2, 3, 8)
        rows[i] = (vector.tolist() if i % 50 else vector[:5].tolist(), int(c if rng.random() < 0.8 else rng.integers(6)))
    rows[7] = ([0] * 8, 1)
    data = [(i, [float(x) for x in v], label, "x", 3) for i, (v, label) in rows.items()]
    odd = [
        (None, [1.0] * 8, 1, "", 0), (2000, None, 1, "", 0), (2001, [1.0] * 7 + [None], 1, "", 0), (2002, [float("nan")] * 8, 1, "", 0),
        (2003, [float("inf")] * 8, 1, "", 0), (2004, [1.0] * 8, None, "", 0), (2005, [], 1, "", 0),
    ]
    table = spark.createDataFrame(data + data[:100] + odd, SCHEMA)
    got = hn.hard_negatives(table, table.where("vec_id % 9 = 0 or vec_id > 1999 or vec_id = 7"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, [i for i in rows if i % 9 == 0 or i == 7])


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "", 0)], SCHEMA)
    assert hn.hard_negatives(table, table.limit(0)).count() == 0
    assert hn.hard_negatives(table.limit(0), table).count() == 0
    assert hn.hard_negatives(table, table).count() == 0


def test_inexact_vectors_stop_the_job(spark):
    table = spark.createDataFrame([(1, [2.0**40], 1, "", 0)], SCHEMA)
    with pytest.raises(Exception, match="exact scores"):
        hn.hard_negatives(table, table).count()
