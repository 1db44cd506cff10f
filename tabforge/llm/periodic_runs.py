"""Stretches of text that repeat themselves: runs of words with a period.

A run is a stretch of words in which every word equals the one a period later.
A suffix array orders the places of a text by what follows them, so places that
share their next ``d`` words lie side by side, in an interval of depth ``d``.
Two places of one interval that are ``d`` words apart and continue differently
mark the last square of a run (Stoye and Gusfield, "Simple and flexible
detection of contiguous repeats using a suffix tree", 2002).  Going through the
smaller side of every interval finds all of them in O(n log n) steps, without a
tree; rotating a square to the left as far as the words agree gives its run.

Everything works on arrays of word numbers, for many texts at once: a word's
number also names its text, so no two texts ever share an interval.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.text import bounded_batches, steps, texts_of

MIN_EXPONENT = 4
MIN_WORDS = 6
# Bytes of text whose words are ordered at once.
TEXT_BYTES = 1_000_000
# Places looked up at once.
_PLACES = 1 << 20


def stretch_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """``ranks[k][i]``: how many stretches of ``2**k`` words sort before the one at ``i``; equal stretches tie.

    The last level has no ties left: it is the inverse suffix array.  Each level
    only sorts the places that still tie.  All levels end with -1, for the
    place after the last word.
    """
    n = len(codes)
    open_ = np.argsort(codes, kind="stable")
    keys, group = codes[open_], np.zeros(n, np.int64)
    rank = np.full(n + 1, -1, np.int32)
    ranks: list[np.ndarray] = []
    while True:
        place = np.arange(len(open_))
        new_group = np.concatenate(([True], group[1:] != group[:-1]))[: len(open_)]
        new_key = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(open_)]
        first = lambda starts: np.maximum.accumulate(np.where(starts, place, 0))
        rank[open_] = group + first(new_key) - first(new_group)
        ranks.append(rank.copy())
        tied = ~(new_key & np.append(new_key[1:], True)[: len(open_)])
        open_ = open_[tied]
        if not len(open_):
            return ranks
        follower = np.minimum(open_ + (1 << (len(ranks) - 1)), n)
        keys = rank[open_].astype(np.int64) * (n + 1) + rank[follower] + 1
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        group = keys // (n + 1)


def common_ahead(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        length += (ranks[k][a + length] == ranks[k][b + length]).astype(np.int64) << k
    return length


def common_behind(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before ``a`` equal those before ``b``, where ``a < b``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        at = np.maximum(a - length - (1 << k), 0)
        fits = a - length >= 1 << k
        length += (fits & (ranks[k][at] == ranks[k][at + b - a])).astype(np.int64) << k
    return length


def interval_sides(depths: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For boundaries ``splits`` between neighbouring suffixes: where the suffixes that share their depth begin and end.

    ``depths[r]`` is the number of words that suffixes ``r - 1`` and ``r`` share.
    Of boundaries of equal depth in one interval, each leaves to the others before it what lies before them.
    """
    bounds = np.append(np.flatnonzero(depths == 0), len(depths))
    widest = int(np.diff(bounds).max())
    # least[k][r] is the smallest of the 2**k depths from r on.
    least = [depths]
    while 2 << (len(least) - 1) <= widest:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    own, begin, end = depths[splits], splits.copy(), splits + 1
    for k in range(len(least) - 1, -1, -1):
        last = len(least[k]) - 1
        fits = begin >= 1 << k
        begin -= (fits & (least[k][np.clip(begin - (1 << k), 0, last)] > own)).astype(np.int64) << k
        fits = end <= last
        end += (fits & (least[k][np.minimum(end, last)] >= own)).astype(np.int64) << k
    return begin - 1, end


def last_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` of every square whose period ends with it; a period may be a multiple of the smallest."""
    where = ranks[-1][:-1].astype(np.int64)
    suffixes = np.empty(len(where), np.int64)
    suffixes[where] = np.arange(len(where))
    depths = np.zeros(len(where), np.int64)
    near = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]]) + 1
    depths[near] = common_ahead(ranks, suffixes[near - 1], suffixes[near])
    begin, end = interval_sides(depths, near)
    # Both parts of an interval share its depth and then continue differently.
    left_is_small = near - begin <= end - near
    small = np.where(left_is_small, begin, near), np.where(left_is_small, near, end)
    other = np.where(left_is_small, near, begin), np.where(left_is_small, end, near)
    sizes = small[1] - small[0]
    total = np.cumsum(sizes)
    found = []
    a = 0
    while a < len(near):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + _PLACES, side="right")))
        n = sizes[a:b]
        of = np.repeat(np.arange(a, b), n)
        member = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + small[0][of]
        place, depth = suffixes[member], depths[near[of]]
        for start, partner in ((place, place + depth), (place - depth, place - depth)):
            inside = np.flatnonzero((partner >= 0) & (partner < len(where)))
            at = where[partner[inside]]
            hit = inside[(at >= other[0][of[inside]]) & (at < other[1][of[inside]])]
            found.append((start[hit], depth[hit]))
        a = b
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([p for p, _ in found]), np.concatenate([d for _, d in found])


def find_runs(codes: np.ndarray, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start and then period; ``period`` is the smallest one."""
    if len(codes) < 2:
        return np.zeros((0, 3), np.int64)
    ranks = stretch_ranks(codes)
    place, period = last_squares(ranks)
    start = place - common_behind(ranks, place, place + period)
    length = place + 2 * period - start
    runs = np.stack((start, length, period), axis=1)[length >= np.maximum(min_words, min_exponent * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has multiples of its smallest period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: pa.Array, min_exponent: int, min_words: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    split = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    starts = np.concatenate(([0], np.cumsum(counts)))
    words = pa.array([word for text in split for word in text], pa.binary()).dictionary_encode()
    doc = np.repeat(np.arange(len(split)), counts)
    runs = find_runs(doc * len(words.dictionary) + words.indices.to_numpy(), min_exponent, min_words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(edges) > 0
    offsets = np.searchsorted(runs[:, 0], starts)
    collapsed = []
    for i, text in enumerate(split):
        if offsets[i] < offsets[i + 1]:
            text = [word for word, gone in zip(text, dropped[starts[i] : starts[i + 1]].tolist(), strict=True) if not gone]
        collapsed.append(b" ".join(text))
    rows = pa.StructArray.from_arrays(
        [runs[:, 0] - starts[doc[runs[:, 0]]], runs[:, 1], runs[:, 2]], ["start", "length", "period"]
    )
    return counts, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS
) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``: the runs of each text, and the text with one period left of each.

    Words are what ASCII white space separates.  ``runs`` lists ``(start,
    length, period)`` in words, from word 0, by start and then period: stretches
    with smallest period ``period``, at least ``min_exponent`` periods and
    ``min_words`` words long, that cannot be extended.  ``collapsed`` drops every
    word that lies in a run after its first period and joins the rest by blanks.

    One row per input row, repeated rows and null ids included; a null or empty
    text has no words, no runs and an empty ``collapsed``.  Other columns are
    not read.  Texts are never cut: the memory of a task follows its longest text.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, size=TEXT_BYTES):
            counts, runs, collapsed = _runs_of_texts(texts_of(batch), min_exponent, min_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), runs, collapsed], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).transform(bounded_batches)
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
