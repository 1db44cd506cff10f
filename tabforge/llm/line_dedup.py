"""Drop lines that many documents share, shuffling only lines that seem repeated.

A first pass puts the hashes of all lines into two Bloom filters: lines seen
once and lines seen twice.  Filters of different tasks merge without loss: what
both have seen once has been seen twice.  A second pass sends only lines of the
second filter, with their text, to be counted exactly; a filter's false alarm
therefore costs a row in a shuffle and never a wrong result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.merging import merged_arrays
from tabforge.llm.text import bounded_batches, steps, texts_of
from tabforge.session import materialize

MIN_DOCUMENTS = 10
BLANKS = " \t\n\x0b\x0c\r"
# Filter size: bits for each line, within bounds that every task can hold.
# Beyond the upper bound more lines that are not repeated travel to the exact count.
BITS_PER_LINE, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 28


def line_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Keys of all lines (stripped of blanks, A-Z lower-cased) and where each text starts."""
    lines = pc.split_pattern(texts, "\n")
    return pc.ascii_lower(pc.utf8_trim(lines.values, characters=BLANKS)), lines.offsets.to_numpy()


def _hashes(keys: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _places(hashes: np.ndarray, n_bytes: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Two (byte, mask) places of each hash."""
    out = []
    for shift in (0, 32):
        bit = (hashes >> np.uint64(shift)) & np.uint64(n_bytes * 8 - 1)
        out.append(((bit >> np.uint64(3)).astype(np.int64), np.left_shift(1, bit & np.uint64(7), dtype=np.uint64).astype(np.uint8)))
    return out


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a Bloom filter may hold."""
    (a, x), (b, y) = _places(hashes, len(bits))
    return (bits[a] & x > 0) & (bits[b] & y > 0)


def add(bits: np.ndarray, hashes: np.ndarray) -> None:
    for byte, mask in _places(hashes, len(bits)):
        np.bitwise_or.at(bits, byte, mask)


def merge_filters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two (once, twice) pairs."""
    return np.stack([a[0] | b[0], a[1] | b[1] | (a[0] & b[0])])


def seen_filters(docs: DataFrame) -> np.ndarray:
    """The (once, twice) Bloom filters over the lines of all rows of ``docs`` (column ``text``)."""
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    n_bytes = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length())) // 8

    def build(batches):
        filters = np.zeros((2, n_bytes), np.uint8)
        for batch in steps(batches):
            hashes, counts = np.unique(_hashes(line_keys(texts_of(batch))[0].to_pylist()), return_counts=True)
            add(filters[1], hashes[(counts > 1) | holds(filters[0], hashes)])
            add(filters[0], hashes)
        return filters

    return merged_arrays(docs.select("text"), build, merge_filters)


def line_decisions(docs: DataFrame, text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(row, lines, dropped)`` for each row of ``docs``: its columns, its lines, and the places of lines to drop.

    A line goes when its key is found in at least ``min_documents`` rows, whether
    once or often in each.  Lines whose key is empty always stay.  A null text counts as one
    empty line, as an empty one does.  Repeated rows count as documents of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    twice = docs.sparkSession.sparkContext.broadcast(seen_filters(rows)[1])

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            keys, starts = line_keys(texts_of(batch))
            names = keys.to_pylist()
            places = np.flatnonzero(holds(twice.value, _hashes(names)))
            found: dict[tuple[int, str], list[int]] = defaultdict(list)
            for i, doc in zip(places.tolist(), (np.searchsorted(starts, places, side="right") - 1).tolist(), strict=True):
                if names[i]:
                    found[doc, names[i]].append(i - int(starts[doc]))
            if found:
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": batch.column(0).take(pa.array([doc for doc, _ in found])),
                        "key": [key for _, key in found],
                        "places": pa.array(found.values(), pa.list_(pa.int32())),
                    }
                )

    seen = materialize(rows.select("node", "text").transform(bounded_batches).mapInArrow(suspects, "node binary, key string, places array<int>"))
    common = seen.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    drops = seen.join(common, "key").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("dropped"))
    joined = rows.select("row", "node").join(drops, "node", "left")
    lines = F.split(F.coalesce(F.col("row").getField(text_col), F.lit("")), "\n")
    return joined.select("row", lines.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def kept_text():
    """The text left over by :func:`line_decisions`."""
    return F.array_join(F.filter("lines", lambda line, i: ~F.array_contains("dropped", i)), "\n")


def drop_common_lines(docs: DataFrame, text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the lines that many documents share taken out of ``text_col``; all other columns as they are."""
    decided = line_decisions(docs, text_col, min_documents)
    return decided.select(F.col("row").withField(text_col, kept_text()).alias("row")).select("row.*")
