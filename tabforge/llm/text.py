"""Vectorised word-level encoding of text columns inside Arrow tasks.

Texts repeat their words, so the costly step of every operator (hashing,
tokenising or scoring one word) runs once for each distinct
blank-separated piece of a batch; NumPy then lays the codes of the pieces out
in text order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Words, once A-Z is lower-cased: runs of digits, a-z and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of text that one step of a task works on.
STEP_BYTES = 5_000_000
# Most bytes of rows that Spark hands to Python at once.
BATCH_BYTES = 8_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORD = re.compile(WORD_PATTERN)
_LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text: str) -> list[str]:
    """The words of ``text`` after lower-casing A-Z."""
    return _WORD.findall(text.lower() if text.isascii() else text.translate(_LOWER))


def hash64(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def bounded_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on hands Python at most ``BATCH_BYTES`` at once.

    Both Spark and the Python worker hold a batch in memory outside the heap.  A
    limit that the session already sets is kept.
    """
    conf = df.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return df


def steps(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        total = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, text: str = "text") -> pa.Array:
    """The text column with nulls as empty strings."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(text)), "")


def expand(codes: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenate, for each code, its run of ``values``; runs lie one after another with ``lengths``."""
    starts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    n = lengths[codes]
    before = np.cumsum(n) - n
    return values[np.repeat(starts[codes] - before, n) + np.arange(int(n.sum()))]


def encode_texts(
    texts: pa.Array, encode: Callable[[list[str]], list[bytes]], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in order, and where each text starts (one more entry than texts).

    ``encode`` maps distinct pieces without blanks to their packed codes of ``dtype``.
    """
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.values.dictionary_encode()
    packed = encode(pieces.dictionary.to_pylist())
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(dtype).itemsize
    codes = pieces.indices.to_numpy()
    counts = np.concatenate(([0], np.cumsum(lengths[codes])))
    values = np.frombuffer(b"".join(packed), dtype)
    return expand(codes, lengths, values), counts[lists.offsets.to_numpy()]


def hash_words(pieces: list[str]) -> list[bytes]:
    """64-bit hashes of the words in each piece."""
    return [b"".join(xxhash.xxh3_64_digest(w)[::-1] for w in words_of(p)) for p in pieces]
