"""Hard negatives: vectors of another label that score close to an anchor's positives, but not too close.

The search for large inner products follows LEMP (Teflioudi and Gemulla, "Exact
and approximate maximum inner product search with LEMP", 2016).  A shard sorts
its vectors by length and cuts them into buckets.  In a bucket of greatest
length ``l``, only vectors whose direction has a cosine of ``t / (|anchor| * l)`` or
more with the anchor can score ``t``.  That bounds every coordinate of the
direction to a range.  Each bucket keeps its coordinates in sorted lists, so the
ranges of the anchor's largest coordinates (its focus) select sets of vectors;
their intersection is then scored exactly.  ``t`` rises with the scores found.

All scores are exact whole numbers, results do not depend on the pruning.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import materialize

# Most vectors of a shard and anchors of a block: a task holds one of each.
SHARD_VECTORS, BLOCK_ANCHORS = 100_000, 10_000
BUCKET_VECTORS = 1_024
FOCUS = 3
POSITIVES, NEGATIVES = 5, 10
# Negatives score at least and at most these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Whole numbers beyond this are not exact in double precision.
EXACT = 2**53
# Guards against rounding where a range rules vectors out.
_SLACK = 1e-6


class Bucket:
    """Vectors of similar length, with the sorted values of every coordinate of their directions."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.rows, self.vectors, self.longest = rows, vectors, lengths[0]
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.ascontiguousarray(np.sort(directions, axis=0).T)

    def candidates(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Places of the vectors that can have this cosine with ``direction``."""
        if cosine <= 0:
            return slice(None)
        middle = direction[focus] * cosine
        reach = np.sqrt(np.maximum((1 - direction[focus] ** 2) * (1 - cosine**2), 0)) + _SLACK
        ranges = []
        for f, low, high in zip(focus, middle - reach, middle + reach, strict=True):
            a, b = np.searchsorted(self.values[f], (low, high + _SLACK))
            ranges.append((b - a, f, a, b))
        ranges.sort()
        n, f, a, b = ranges[0]
        # Where no range rules out half of the bucket, scoring all of it is cheaper.
        if 2 * n > len(self.rows):
            return slice(None)
        inside = np.zeros(len(self.rows), np.int8)
        for _, f, a, b in ranges:
            inside[self.order[f, a:b]] += 1
        return np.flatnonzero(inside == len(ranges))


class Shard:
    """Vectors of one length in buckets, the longest vectors first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        lengths = np.sqrt(np.square(vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        cuts = range(0, len(order), BUCKET_VECTORS)
        self.buckets = [Bucket(part, vectors[part], lengths[part]) for part in (order[c : c + BUCKET_VECTORS] for c in cuts)]

    def best(self, anchor: np.ndarray, allowed: Callable[[np.ndarray], np.ndarray], low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` highest scores from ``low`` to ``high``, ties to smaller ids, among allowed rows."""
        length = float(np.sqrt(np.square(anchor).sum()))
        direction = anchor / length if length else anchor
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for bucket in self.buckets:
            most = length * float(bucket.longest)
            if low > most * (1 + _SLACK):
                break
            picked = bucket.candidates(direction, focus, min(low / most, 1.0) if most else 0.0)
            found = bucket.vectors[picked] @ anchor
            fits = np.flatnonzero((found >= low) & (found <= high))
            fits = fits[allowed(bucket.rows[picked][fits])]
            if not len(fits):
                continue
            rows, scores = np.append(rows, bucket.rows[picked][fits]), np.append(scores, found[fits])
            if len(rows) >= k:
                order = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[order], scores[order]
                low = max(low, scores[-1])
        order = np.lexsort((self.ids[rows], -scores))
        return rows[order], scores[order]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search(vectors: pa.Table, anchors: pa.Table, k: int, positive: bool) -> pa.Table:
    """The shard's best rows for each anchor, or for each anchor and range of scores."""
    columns = {"anchor_id": [], "target": [], "vec_id": [], "score": []}
    if vectors.num_rows and anchors.num_rows:
        shard = Shard(vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), _matrix(vectors))
        asked = zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "target", "low", "high")), _matrix(anchors), strict=True)
        for own, label, target, low, high, vector in asked:
            if positive:
                allowed = lambda rows: (shard.labels[rows] == label) & (shard.ids[rows] != own)
            else:
                allowed = lambda rows: shard.labels[rows] != label
            rows, scores = shard.best(vector, allowed, low, high, k)
            columns["anchor_id"] += [own] * len(rows)
            columns["target"] += [target] * len(rows)
            columns["vec_id"] += shard.ids[rows].tolist()
            columns["score"] += scores.astype(np.int64).tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _highest(vectors: DataFrame, anchors: DataFrame, k: int, positive: bool, shards: int, blocks: int) -> DataFrame:
    """``(anchor_id, target, rank, vec_id, score)``: every block of anchors against every shard, then the shards' best merged."""
    length = F.size("vector").alias("length")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.select("vec_id", "label", "vector", "shard", length, every_block.alias("block"))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = anchors.select("*", length, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every_shard.alias("shard"))
    keys = ["shard", "block", "length"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        lambda left, right: _search(left, right, k, positive), "anchor_id long, target long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the other candidates of its label with the highest
    inner products.  Each of them gets the highest-scoring candidates of other
    labels between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of its own score, from
    rank 1; ties go to smaller ids.  A positive without any such candidate, as
    all with a negative score, gives no rows.

    Vectors hold whole numbers, and only vectors of one length are compared.
    Rows with a null id, label or vector, or a component that is null or not finite,
    take no part; of rows that repeat an id, the first in order of label and
    vector counts.  A vector so long that its scores would not be exact stops the job.
    Other columns are not read.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.isnotnull("vec_id") & F.isnotnull("label") & finite & (F.size("vector") > 0))
        rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one")).select("vec_id", "one.*")
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        exact = F.when(squares < EXACT, F.col("vector")).otherwise(F.raise_error(F.lit("vectors too long for exact scores")))
        return rows.withColumn("vector", exact)

    points, asked = materialize(usable(candidates)), materialize(usable(anchors))
    cores = points.sparkSession.sparkContext.defaultParallelism
    n = points.count()
    # Small tables are still spread over all cores; a shard is worth its index from a few buckets on.
    shards = max(math.ceil(n / SHARD_VECTORS), min(cores, math.ceil(n / (4 * BUCKET_VECTORS))), 1)
    blocks = max(math.ceil(asked.count() / BLOCK_ANCHORS), 1)
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    open_range = asked.select("*", F.lit(-1).cast("long").alias("target"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    pairs = materialize(_highest(points, open_range, positives, True, shards, blocks)).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole scores s with LEAST * p <= 100 * s <= MOST * p.
    low = F.expr(f"ceil(cast({LEAST_PERCENT} * positive_score as decimal(30, 0)) / 100)").cast("double")
    high = F.expr(f"floor(cast({MOST_PERCENT} * positive_score as decimal(30, 0)) / 100)").cast("double")
    ranges = pairs.where("positive_score >= 0").select(F.col("anchor_id").alias("vec_id"), F.col("positive_id").alias("target"), low.alias("low"), high.alias("high"))
    found = _highest(points, asked.join(ranges, "vec_id"), negatives, False, shards, blocks)
    return found.join(pairs.withColumnRenamed("positive_id", "target"), ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
