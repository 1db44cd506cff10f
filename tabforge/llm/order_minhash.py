"""Fingerprints of texts that are sensitive to edit distance.

Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit
distance", 2019) numbers the occurrences of every k-mer of a text, so that
repeats count, and draws samples from them.  A sample takes the few k-mers that
one random order puts first and hashes them in the order in which they stand in
the text.  Two texts agree in a sample only if they share those k-mers *and*
their order, which a plain MinHash does not see.  The share of samples in which
two fingerprints agree is their likeness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.text import bounded_batches, steps

# Characters of a k-mer, k-mers of a sample, and samples of a fingerprint.
KMER, TUPLE, SAMPLES = 8, 2, 64
# Hexadecimal digits of one sample; unlike samples agree once in 65,536 times.
DIGITS = 4
TEXT_BYTES = 200_000

# K-mers of a text that a sample first narrows its choice to, on average.
EXPECTED = 20
# K-mers that are ranked at once, so that they stay in the processor's cache.
_BLOCK = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX2
    return x ^ (x >> np.uint64(29))


def numbered_kmers(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-numbered k-mers of all texts in order, and where each text starts.

    A text shorter than a k-mer is one k-mer; an empty one has none.
    """
    n = np.fromiter(map(len, texts), np.int64, len(texts))
    padded = "".join(text if not 0 < len(text) < KMER else text.ljust(KMER, "\0") for text in texts)
    letters = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    long_ = np.where(n > 0, np.maximum(n, KMER), 0)
    counts = np.maximum(long_ - KMER + 1, 0)
    starts = np.concatenate(([0], np.cumsum(counts)))
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    last = len(letters) - KMER + 1
    kmers = letters[:last].copy()
    for k in range(1, KMER):
        kmers *= _MIX
        kmers += letters[k : last + k]
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    kmers = _mixed(kmers[np.arange(len(text)) + np.repeat((np.cumsum(long_) - long_) - starts[:-1], counts)])
    # The n-th occurrence of a k-mer in its text gets a hash of its own.
    keys = kmers + text * _MIX
    order = np.argsort(keys)
    # Sorting places within equal keys afterwards is faster than a stable sort.
    same = keys[order[1:]] == keys[order[:-1]]
    group = np.concatenate(([0], np.cumsum(~same)))
    order = np.sort(group << 32 | order) & 0xFFFFFFFF
    same = np.concatenate(([False], same))
    place = np.arange(len(order))
    earlier = np.empty(len(order), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return _mixed(kmers + earlier * _MIX), starts


def _first_kmers(x: np.ndarray, first: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Places in ``x`` of the k-mers that each factor puts first in each text, as (pick, factor, text); -1 where a text has no more."""
    sizes = np.diff(np.append(first, len(x)))
    text = np.repeat(np.arange(len(first)), sizes)
    short = (x >> np.uint64(32)).astype(np.uint32)
    expected = EXPECTED
    while True:
        # About this many k-mers of each text rank below its limit; only they are looked at again.
        limit = np.minimum(expected / sizes * 2.0**32, 2.0**32 - 1).astype(np.uint32)[text]
        found = [np.flatnonzero(short * factor <= limit) for factor in factors]
        place = np.concatenate(found)
        factor = np.repeat(np.arange(len(factors)), [len(f) for f in found])
        groups = np.bincount(factor * len(first) + text[place], minlength=len(factors) * len(first))
        if (groups.reshape(len(factors), -1) >= np.minimum(sizes, TUPLE)).all():
            break
        expected *= 16
    ranks = (short[place] * factors[factor]).astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)
    starts = np.cumsum(groups) - groups
    picked = np.empty((TUPLE, len(groups)), np.int64)
    for t in range(TUPLE):
        least = np.minimum.reduceat(ranks, starts)
        picked[t] = np.where(least == _LAST, -1, (least & np.uint64(0xFFFFFFFF)).astype(np.int64))
        ranks[ranks == np.repeat(least, groups)] = _LAST
    return picked.reshape(TUPLE, len(factors), len(first))


def order_samples(kmers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` 16-bit samples for each text; a text without k-mers has zeros."""
    out = np.zeros((len(starts) - 1, SAMPLES), np.uint16)
    full = np.flatnonzero(np.diff(starts))
    starts = np.append(starts[full], starts[-1])
    factors = (_mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _MIX) | np.uint64(1)).astype(np.uint32)
    a = 0
    while a < len(full):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + _BLOCK, side="right")) - 1)
        x = kmers[starts[a] : starts[b]]
        picked = np.sort(_first_kmers(x, starts[a:b] - starts[a], factors), axis=0)
        mark = np.zeros(picked.shape[1:], np.uint64)
        for place in picked:
            mark = _mixed(mark + np.where(place < 0, np.uint64(0), x[place])) * _MIX
        out[full[a:b]] = (mark >> np.uint64(48)).T
        a = b
    return out


def fingerprints(docs: DataFrame, text_cols: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and, for each text column, its fingerprint as ``<column>_fingerprint``.

    A fingerprint is a string of ``SAMPLES * DIGITS`` hexadecimal digits.  Equal
    texts have equal ones, in any row, run or session; a null text counts as an
    empty one, whose digits are all 0.  One row per input row, in any order of
    columns; other columns are not read.
    """
    kept = docs.select(*keep).schema.fields
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    names = [f"{c}_fingerprint" for c in text_cols]

    def of(texts: pa.Array) -> pa.Array:
        samples = order_samples(*numbered_kmers(["" if t is None else t for t in texts.to_pylist()]))
        digits = samples.astype(">u2").tobytes().hex().encode()
        ends = np.arange(0, len(digits) + 1, SAMPLES * DIGITS, dtype=np.int32)
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(digits))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "_text0", TEXT_BYTES):
            columns = [*batch.columns[: len(kept)], *map(of, batch.columns[len(kept) :])]
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], *names])

    texts = [F.col(c).alias(f"_text{i}") for i, c in enumerate(text_cols)]
    rows = docs.select(*keep, *texts).transform(bounded_batches)
    return rows.mapInArrow(run, ", ".join([*fields, *[f"`{n}` string" for n in names]]))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of samples in which two fingerprints agree, from 0 to 1; null if one is null."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    digits = lambda c, i: F.substring(c, F.lit(i * DIGITS + 1), F.lit(DIGITS))
    agree = sum(((digits(a, i) == digits(b, i)).cast("int") for i in range(SAMPLES)), F.lit(0))
    return agree / F.lit(float(SAMPLES))
