"""Nearest neighbours with one vantage-point tree per shard.

Vectors are dealt to shards of bounded size.  A shard builds a tree in its task
and answers all queries of a block; the best candidates of the shards are then
merged.  The triangle inequality tells which branches cannot hold a nearer
vector.  A relaxation factor above 1 also skips branches that could hold one
only by a narrow margin; 1 gives exact results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import materialize

VECTORS_PER_SHARD = 20_000
LEAF_VECTORS = 64
QUERIES_PER_BLOCK = 20_000
# Guards against rounding where branches are ruled out.
_SLACK = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each of ``b``, from their differences."""
    out = np.empty((len(a), len(b)))
    for i, row in enumerate(a):
        out[i] = np.sqrt(np.square(b - row).sum(axis=1))
    return out


class VantagePointTree:
    """A tree over ``vectors``; ties between equal distances go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray) -> tuple:
        if len(members) <= LEAF_VECTORS:
            return (members,)
        away = distances(self.vectors[members[:1]], self.vectors[members])[0]
        order = np.argsort(away, kind="stable")
        if away[order[0]] == away[order[-1]]:
            # All alike: no distance can tell them apart.
            return (members,)
        half = len(members) // 2
        sides = []
        for part in (order[:half], order[half:]):
            # Members keep the order of their ids within a branch.
            sides.append((away[part[0]], away[part[-1]], self._build(members[np.sort(part)])))
        return (self.vectors[members[:1]], sides)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest for each query, leaving out the id ``own``; missing ones are infinitely far."""
        self._best = np.full((len(queries), k), np.inf)
        self._who = np.full((len(queries), k), np.iinfo(np.int64).max)
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, asked, least = stack.pop()
            open_ = least * relax <= self._best[asked, -1] + _SLACK
            asked = asked[open_]
            if not len(asked):
                continue
            if len(node) == 1:
                self._scan(node[0], queries, own, asked, k)
                continue
            point, sides = node
            away = distances(point, queries[asked])[0]
            gaps = [np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in sides]
            near = gaps[0] <= gaps[1]
            # The nearer branch of each query is searched first, so it comes last on the stack.
            for side, first in ((0, False), (1, False), (1, True), (0, True)):
                mine = near if (side == 0) == first else ~near
                if mine.any():
                    stack.append((sides[side][2], asked[mine], gaps[side][mine]))
        return self._who, self._best

    def _scan(self, members: np.ndarray, queries: np.ndarray, own: np.ndarray, asked: np.ndarray, k: int) -> None:
        for start in range(0, len(members), 4096):
            part = members[start : start + 4096]
            away = distances(queries[asked], self.vectors[part])
            ids = np.broadcast_to(self.ids[part], away.shape)
            away[ids == own[asked, None]] = np.inf
            all_away = np.concatenate((self._best[asked], away), axis=1)
            all_ids = np.concatenate((self._who[asked], ids), axis=1)
            order = np.lexsort((all_ids, all_away), axis=1)[:, :k]
            self._best[asked] = np.take_along_axis(all_away, order, 1)
            self._who[asked] = np.take_along_axis(all_ids, order, 1)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` in double precision, without null ids and null, empty, zero or non-finite vectors."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(F.isnotnull("vec_id") & finite & F.exists("vector", lambda x: x != 0))


def _searcher(queries, k: int, relax: float):
    """Builds the tree of one shard and answers all queries of its length."""

    def search(table: pa.Table) -> pa.Table:
        n = table["length"][0].as_py()
        own, vectors = queries.value.get(n, (np.zeros(0, np.int64), np.zeros((0, n))))
        tree = VantagePointTree(table["vec_id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, n))
        who, away = tree.search(vectors, own, k, relax)
        real = np.isfinite(away)
        return pa.table({"query_id": np.repeat(own, k)[real.ravel()], "vec_id": who[real], "score": away[real]})

    return search


def nearest_neighbours(
    candidates: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest candidates, nearest first.

    ``score`` is the Euclidean distance; ties go to the smaller id, and a
    candidate with the query's id is left out.  Unusable vectors (null, zero, or
    with null or non-finite components) take no part.  Rows that repeat an id
    count once, with the first of their vectors in array order.  Vectors of another length than a
    query's are not compared with it.  Other columns are not read.
    """
    one_each = lambda df: usable_vectors(df, id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    points, asked = materialize(one_each(candidates)), materialize(one_each(queries))
    shards = max(1, math.ceil(points.count() / VECTORS_PER_SHARD))
    blocks = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
    sharded = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("length", F.size("vector"))
    schema = "query_id long, vec_id long, score double"
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)) == block).toArrow()
        by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        ids, lengths = part["vec_id"].to_numpy(), np.array([len(v) for v in part["vector"]], np.int64)
        flat = part["vector"].combine_chunks().flatten().to_numpy() if len(part) else np.zeros(0)
        for n in np.unique(lengths):
            by_length[int(n)] = ids[lengths == n], flat[np.repeat(lengths == n, lengths)].reshape(-1, n)
        shared = points.sparkSession.sparkContext.broadcast(by_length)

        answers = sharded.groupBy("shard", "length").applyInArrow(_searcher(shared, k, relax), schema)
        found = answers if found is None else found.union(answers)
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )
