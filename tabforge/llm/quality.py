"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted: one of the documents
labelled good, one of the whole corpus.  A document's log weight is the log of
the ratio of its probabilities under the two, and adding Gumbel noise to the log
weights and taking the largest draws documents in proportion to their weights,
without replacement (Xie et al., "Data selection for language models via
importance resampling", 2023).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.merging import merged_arrays
from tabforge.llm.text import encode_texts, steps, texts_of
from tabforge.session import join_lookup, materialize

GRAM_SLOTS = 1 << 16
# Log weights are those of a text of so many n-grams, so length alone neither saves nor dooms a text.
STANDARD_GRAMS = 100
SEED = 23
# The rest of a distribution is ordered on the driver once so few values are left.
LAST_VALUES = 10_000

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEAT = np.uint64(1)


def _hash_tokens(pieces: list[str]) -> list[bytes]:
    return [b"".join(xxhash.xxh3_64_digest(t) for t in _TOKEN.findall(p.lower())) for p in pieces]


def gram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all unigrams and bigrams, and the index of each one's text.

    Tokens are runs of word characters or of marks.  A token that only repeats
    the one before it counts as "repeat", whatever it is.
    """
    tokens, starts = encode_texts(texts, _hash_tokens, np.uint64)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    follows = np.concatenate(([False], doc[1:] == doc[:-1])) if len(doc) else np.zeros(0, bool)
    again = follows.copy()
    again[1:] &= tokens[1:] == tokens[:-1]
    tokens = np.where(again, _REPEAT, tokens)
    pairs = np.flatnonzero(follows)
    two = (tokens[pairs - 1] * _MIX ^ tokens[pairs]) * _MIX
    slots = np.concatenate(((tokens * _MIX) >> np.uint64(48), two >> np.uint64(48))).astype(np.int64)
    return slots, np.concatenate((doc, doc[pairs]))


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log of target over corpus probability for each slot, from ``(text, good)`` rows."""

    def build(batches):
        counts = np.zeros((2, GRAM_SLOTS), np.int64)
        for batch in steps(batches):
            slots, doc = gram_slots(texts_of(batch))
            good = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(slots[good[doc]], minlength=GRAM_SLOTS)
            counts[1] += np.bincount(slots, minlength=GRAM_SLOTS)
        return counts

    counts = merged_arrays(docs.select("text", "good"), build, np.add) + 1.0
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest of a column's finite values, by counts in ever narrower ranges."""
    low, high, above = *df.agg(F.min(column), F.max(column)).first(), 0
    while True:
        inside = df.where(F.col(column).between(low, high))
        if low == high or inside.count() <= LAST_VALUES:
            return inside.orderBy(F.desc(column)).select(column).limit(k - above).agg(F.min(column)).first()[0]
        width = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        for row in inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).orderBy(F.desc("part")).collect():
            if above + row.n >= k:
                low, high = row.a, row.b
                break
            above += row.n


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, doc_id, good, log_weight, draw)`` for each row of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good); an id whose labels
    differ counts as not good, a null label as none.  A text without tokens has
    the log weight 0.  ``draw`` adds Gumbel noise that depends on the row's id and text
    only, so reruns agree.
    """
    verdicts = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("label_id")).agg((F.min("quality") == 1).alias("good"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    labelled = join_lookup(rows, verdicts, ["label_id"], "left")
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(labelled))

    def score(texts: pa.Array) -> np.ndarray:
        slots, doc = gram_slots(texts)
        total = np.bincount(doc, ratios.value[slots], minlength=len(texts))
        return STANDARD_GRAMS * total / np.maximum(np.bincount(doc, minlength=len(texts)), 1)

    @F.arrow_udf("double")
    def log_weight(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            yield pa.array(np.concatenate([score(texts_of(part)) for part in steps([batch])] or [np.zeros(0)]))

    uniform = (F.pmod(F.xxhash64(F.lit(SEED), "label_id", "text"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return labelled.select(
        "row", F.col("label_id").alias("doc_id"), "good", log_weight("text").alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise")
    ).withColumn("draw", F.col("log_weight") + F.col("noise"))


def good_count(scored: DataFrame) -> int:
    """How many documents to draw: those that weigh more than the border between the labelled classes.

    The border lies halfway between the 1st percentile of the good and the 99th
    of the others; without labels of both kinds every document counts.
    """
    log_weight = lambda good, p: F.percentile_approx(F.when(F.col("good") == good, F.col("log_weight")), p, 1000)
    good, other = scored.agg(log_weight(True, 0.01), log_weight(False, 0.99)).first()
    border = float("-inf") if good is None or other is None else min(good, (good + other) / 2)
    return scored.where(F.col("log_weight") >= border).count()


def resampled(docs: DataFrame, labels: DataFrame, k: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, doc_id, log_weight, draw, selected)``: each row of ``docs`` and whether it is among the ``k`` drawn.

    Without ``k`` the labels set the number, see :func:`good_count`.  Rows that tie
    with the last one drawn, as repeated rows may, are drawn with it.
    """
    scored = quality_scores(docs, labels, id_col, text_col)
    light = materialize(scored.select("good", "log_weight", "draw"))
    k = good_count(light) if k is None else k
    least = kth_largest(light, "draw", k) if 0 < k < light.count() else float("-inf" if k else "inf")
    return scored.withColumn("selected", F.col("draw") >= least).drop("good", "noise")
