"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

The corpus becomes blocks of whole documents.  A block holds

* ``ids``: the token ids of its documents one after another, little-endian
  unsigned integers of ``width`` bytes;
* ``low`` and ``high``: the ends of its documents as a monotone sequence in
  Elias-Fano form.  Each end keeps its lowest ``low_bits`` bits packed in
  ``low``; the rest is written in unary in ``high``, where the i-th set bit at
  position p stands for the upper part p - i;
* ``doc_ids`` and the block's place: ``part``, ``block`` and ``start``, the
  number of ids in all blocks before it.

The sequence takes about 2 + log2(ids / documents) bits a document.
:func:`select` answers "where does document i end" from ``high`` with a rank
directory and a scan of one word, so no table of 64-bit offsets is needed.

Blocks are rows of a Parquet table: Spark's committer makes a retried or
speculative task safe, and every store that Spark writes to will do.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.llm.text import bounded_batches, encode_texts, steps, texts_of
from tabforge.session import join_lookup

# Ids in a block, unless one document holds more.
BLOCK_IDS = 4_000_000
# Distinct words whose ids a worker keeps between batches.
KEPT_WORDS = 400_000
BLOCK_SCHEMA = (
    "part int, block int, n_docs long, n_ids long, width int, "
    "ids binary, low_bits int, low binary, high binary, doc_ids array<{id_type}>"
)


def encode_ends(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """Elias-Fano form of a non-decreasing sequence: ``(low_bits, low, high)``."""
    ends = np.asarray(ends, np.uint64)
    n = len(ends)
    if not n:
        return 0, b"", b""
    low_bits = max(0, (int(ends[-1]) // n).bit_length() - 1)
    bits = (ends[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    places = (ends >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    return low_bits, low, np.packbits(high, bitorder="little").tobytes()


class Ends:
    """Select over an Elias-Fano sequence without unpacking it."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes) -> None:
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        # One running count for each 64 bytes: the directory adds under 2 % to the bits.
        chunks = np.add.reduceat(np.bitwise_count(self.high), np.arange(0, len(self.high), 64), dtype=np.int64) if n else []
        self.before = np.concatenate(([0], np.cumsum(chunks))).astype(np.int64)

    def select(self, i: int) -> int:
        """The i-th value, counted from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        chunk = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = np.unpackbits(self.high[chunk * 64 : chunk * 64 + 64], bitorder="little")
        place = chunk * 512 + int(np.flatnonzero(bits)[i - self.before[chunk]])
        first = i * self.low_bits
        part = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        part = part[first % 8 : first % 8 + self.low_bits]
        return (place - i << self.low_bits) + sum(int(b) << k for k, b in enumerate(part))

    def all(self) -> np.ndarray:
        """Every value in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (places - np.arange(self.n) << self.low_bits) + bits @ (1 << np.arange(self.low_bits, dtype=np.int64))


class _Words:
    """Packed ids of single words by a tokenizer that treats blank-separated pieces alone."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.kept: dict[str, bytes] = {}
        self.splits_words = self._splits_words()

    def _splits_words(self) -> bool:
        """Whether letters, and the marks after them, are always split and lower-cased alone."""
        encode = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        pattern = r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
        return pattern in self.tokenizer.to_str() and encode("Word, Next.\nlast;").ids == encode("word , next . last ;").ids

    def pack(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        kept, tokenize, whole = self.kept, self.tokenizer.model.tokenize, []
        out: list[bytes | None] = []
        for piece in pieces:
            stem = piece.rstrip(".,;:!?")
            tail = piece[len(stem) :]
            if not (stem.isascii() and stem.isalpha()):
                stem, tail = piece, ""
            else:
                stem = stem.lower()
            if (ids := kept.get(stem)) is None:
                if stem.isascii() and stem.isalpha():
                    ids = kept[stem] = np.array([t.id for t in tokenize(stem)], self.dtype).tobytes()
                else:
                    whole.append((len(out), stem))
            if tail:
                if tail not in kept:
                    kept[tail] = self.pack([tail])[0]
                ids += kept[tail]
            out.append(ids)
        for (i, piece), ids in zip(whole, self.pack([p for _, p in whole]), strict=True):
            out[i] = kept[piece] = ids
        return out


@functools.cache
def _words(path: str) -> _Words:
    return _Words(path)


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and where each text starts, as the tokenizer's own ``encode`` gives them."""
    words = _words(path)
    if words.splits_words:
        return encode_texts(texts, words, words.dtype)
    packed = words.pack(texts.to_pylist())
    ids = np.frombuffer(b"".join(packed), words.dtype)
    return ids, np.concatenate(([0], np.cumsum([len(p) // words.dtype.itemsize for p in packed]))).astype(np.int64)


def _blocks(path: str, end_id: int, id_type: pa.DataType, block_ids: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def close() -> pa.RecordBatch:
            nonlocal block, held
            ids = np.concatenate([x[0] for x in held])
            ends = np.cumsum(np.concatenate([x[1] for x in held]))
            low_bits, low, high = encode_ends(ends)
            row = {
                "part": pa.array([part], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "n_docs": [len(ends)],
                "n_ids": [len(ids)],
                "width": pa.array([ids.dtype.itemsize], pa.int32()),
                "ids": [ids.tobytes()],
                "low_bits": pa.array([low_bits], pa.int32()),
                "low": [low],
                "high": [high],
                "doc_ids": pa.ListArray.from_arrays([0, len(ends)], pa.concat_arrays([x[2] for x in held]).cast(id_type)),
            }
            block, held = block + 1, []
            return pa.RecordBatch.from_pydict(row)

        for batch in steps(batches):
            ids, starts = token_ids(texts_of(batch), path)
            # An end id after each document.
            ids = np.insert(ids, starts[1:], end_id)
            lengths = np.diff(starts) + 1
            held.append((ids, lengths, batch.column(0)))
            if sum(len(x[0]) for x in held) >= block_ids:
                yield close()
        if held:
            yield close()

    return run


def write_token_files(
    docs: DataFrame,
    out: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenise every text and write blocks in ascending order of ``id_col`` to the new folder ``out``.

    Null and empty texts hold the end id alone.  Null ids come first; rows that
    share an id are ordered by their text, so a rerun writes the same ids.  Only
    the two named columns are read.  An empty table gives an empty folder of
    blocks.  Rows are dealt by ranges of (id, text hash), so that neither a
    frequent id nor null ids end up in one task.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    ranged = (
        rows.withColumn("spread", F.xxhash64("text"))
        .repartitionByRange("doc_id", "spread")
        .sortWithinPartitions("doc_id", "spread", "text")
        .select("doc_id", "text")
    )
    from pyspark.sql.pandas.types import to_arrow_type

    build = _blocks(tokenizer, end_id, to_arrow_type(id_type), block_ids)
    ranged.transform(bounded_batches).mapInArrow(build, BLOCK_SCHEMA.format(id_type=id_type.simpleString())).write.parquet(out)


def block_starts(blocks: DataFrame) -> DataFrame:
    """``(part, block, start)``: ids before each block; sums over parts, then within each part."""
    sizes = blocks.select("part", "block", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("inside")).alias("start")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the files alone: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                value = {k: v.as_py() for k, v in row.items() if k not in ("doc_ids", "ids")}
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{value['width']}").astype("<u4")
                ends = Ends(value["n_docs"], value["low_bits"], value["low"], value["high"]).all()
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": row["doc_ids"].values,
                        "start": value["start"] + starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
                    }
                )

    columns = ["n_docs", "width", "ids", "low_bits", "low", "high", "doc_ids", "start"]
    return (
        join_lookup(blocks, block_starts(blocks), ["part", "block"], "inner")
        .select(*columns)
        .transform(bounded_batches).mapInArrow(run, f"doc_id {id_type.simpleString()}, start long, n_tokens long, ids_crc32 long")
    )
