"""Near-duplicate texts by improved consistent weighted sampling.

A text is the multiset of its five-word shingles, each weighted by term
frequency times inverse document frequency.  Samples drawn consistently from
these weights agree between two texts with a probability equal to their
weighted Jaccard similarity (Ioffe, "Improved consistent sampling, weighted
minhash and L1 sketching", 2010).  Bands of samples find candidates, which an
exact computation of the similarity then confirms.

The inverse document frequency only moves a weight between 1 and
``1 + IDF_SHARE``.  A plain one would make the shingles that thousands of
near copies share almost worthless against the few words in which they
differ, and so split the largest groups of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.merging import merged_arrays
from tabforge.llm.text import bounded_batches, encode_texts, hash_words, steps, texts_of
from tabforge.session import join_lookup, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 12 bands of 4 samples find a pair of similarity 0.8 with probability 0.998.
BANDS, BAND_SAMPLES = 12, 4
SAMPLES = BANDS * BAND_SAMPLES
# Hashed document-frequency table: its size is fixed, whatever the corpus.
FREQUENCY_SLOTS = 1 << 18
IDF_SHARE = 0.25
# Of 48 samples' two-bit marks, a pair of similarity 0.8 differs in 7 on average;
# one in 100,000 such pairs differs in more than this.
MAX_UNLIKE_MARKS = 18

# Each text's shingles toggle the bits of two maps of this many 64-bit numbers:
# one for common shingles, one for those that weigh at least RARE_WEIGHT.
MAP_LONGS = 16
RARE_WEIGHT = 1 + 0.8 * IDF_SHARE
# Texts still apart in a bucket meet about this many of its texts, then the square of it, and so on to all.
MEETINGS = 64

_ELEMENT_BITS = 44
_BLOCK = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, their counts, and where each text starts.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, starts = encode_texts(texts, hash_words, np.uint64)
    n = np.diff(starts)
    # Short texts are padded with zeros, so that each gives one shingle.
    padded = np.where((n > 0) & (n < SHINGLE_WORDS), SHINGLE_WORDS, n)
    if (padded != n).any():
        new = np.zeros(int(padded.sum()), np.uint64)
        new[np.repeat(np.cumsum(padded) - padded - starts[:-1], n) + np.arange(len(words))] = words
        words = new
    doc = np.repeat(np.arange(len(n), dtype=np.uint64), padded)
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(n) + 1, np.int64)
    last = len(words) - SHINGLE_WORDS + 1
    shingles = words[:last].copy()
    for k in range(1, SHINGLE_WORDS):
        shingles *= _MIX
        shingles ^= shingles >> np.uint64(31)
        shingles += words[k : last + k]
    shingles = (shingles * _MIX2) >> np.uint64(64 - _ELEMENT_BITS)
    inside = doc[:last] == doc[SHINGLE_WORDS - 1 :]
    keys = np.sort((doc[:last] << np.uint64(_ELEMENT_BITS) | shingles)[inside])
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    bounds = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(_ELEMENT_BITS))
    return keys & np.uint64((1 << _ELEMENT_BITS) - 1), counts, bounds


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Texts that hold a shingle of each hash slot, over all rows; the last entry counts the rows."""

    def build(batches):
        total = np.zeros(FREQUENCY_SLOTS + 1, np.int64)
        for batch in steps(batches):
            shingles, _, _ = shingle_counts(texts_of(batch))
            total[:-1] += np.bincount((shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64), minlength=FREQUENCY_SLOTS)
            total[-1] += batch.num_rows
        return total

    return merged_arrays(docs.select("text"), build, np.add)


def slot_weights(frequencies: np.ndarray) -> np.ndarray:
    """Weight of one occurrence for each hash slot, from 1 (in every text) to ``1 + IDF_SHARE`` (in one)."""
    n = max(int(frequencies[-1]), 1)
    rarity = np.log(n / np.clip(frequencies[:-1], 1, n)) / np.log(n + 1)
    return (1 + IDF_SHARE * rarity).astype(np.float32)


def weigh(shingles: np.ndarray, counts: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts, dtype=np.float32)) * by_slot[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)]


def samples(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples (32-bit marks) for each run of shingles; no run may be empty."""
    seeds = (np.arange(1, SAMPLES + 1, dtype=np.uint64) * _MIX2) ^ _MIX
    log_weights = np.log(weights, dtype=np.float32)
    out = np.empty((len(starts) - 1, SAMPLES), np.uint32)
    a = 0
    while a < len(starts) - 1:
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + _BLOCK, side="right")) - 1)
        x, weight, runs = shingles[starts[a] : starts[b]], log_weights[starts[a] : starts[b]], starts[a:b] - starts[a]
        ranked = np.empty((len(x), 2), np.uint32)
        for k, seed in enumerate(seeds):
            z = (x ^ seed) * _MIX
            z ^= z >> np.uint64(32)
            z *= _MIX2
            z ^= z >> np.uint64(29)
            # r and c follow a Gamma(2, 1) distribution, beta a uniform one.
            u = (z.view(np.uint16).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-16)
            r, c = -np.log(u[::2] * u[1::2]).reshape(-1, 2).T
            z *= _MIX
            low, high = z.view(np.uint32).reshape(-1, 2).T
            beta = (high >> np.uint32(8)).astype(np.float32) * np.float32(2.0**-24)
            t = np.floor(weight / r + beta)
            score = np.log(c) - r * (t - beta + 1)
            # The smallest score wins; its bits carry the sample's mark with them.
            ranked[:, 0] = low ^ (t.view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(15))
            ranked[:, 1] = (score + np.float32(128)).view(np.uint32)
            out[a:b, k] = np.minimum.reduceat(ranked.view(np.uint64).ravel(), runs).astype(np.uint32)
        a = b
    return out


def toggled_bits(shingles: np.ndarray, starts: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
    """Two bit maps for each run of distinct shingles, each of which toggles one bit of one map.

    The maps of two texts differ in no more bits than the texts differ in shingles.
    """
    maps = np.zeros((len(starts) - 1) * 2 * MAP_LONGS, np.uint64)
    rare = by_slot[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)] >= RARE_WEIGHT
    at = (np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * 2 + rare) * MAP_LONGS
    at += (shingles >> np.uint64(6) & np.uint64(MAP_LONGS - 1)).astype(np.int64)
    np.bitwise_xor.at(maps, at, np.uint64(1) << (shingles & np.uint64(63)))
    return maps


def sketches(docs: DataFrame, by_slot: np.ndarray) -> DataFrame:
    """``(node, bands, mark0, mark1, total, bits)`` for each row of ``(node, text)`` whose text has words.

    ``total`` is the weight of its shingles, ``bits`` their map, see :func:`toggled_bits`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(by_slot)
    bit = np.uint64(1) << np.arange(SAMPLES, dtype=np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            shingles, counts, starts = shingle_counts(texts_of(batch))
            full = np.flatnonzero(np.diff(starts))
            if not len(full):
                continue
            starts = np.append(starts[full], starts[-1])
            weights = weigh(shingles, counts, shared.value)
            marks = samples(shingles, weights, starts)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for k in range(BAND_SAMPLES):
                bands = (bands ^ marks[:, k::BAND_SAMPLES]) * _MIX
                bands ^= bands >> np.uint64(32)
            bands = (bands + np.arange(BANDS, dtype=np.uint64)) * _MIX2
            lists = lambda x, width: pa.ListArray.from_arrays(np.arange(0, x.size + 1, width, dtype=np.int32), x.view(np.int64).ravel())
            yield pa.RecordBatch.from_pydict(
                {
                    "node": batch.column(0).take(pa.array(full)),
                    "bands": lists(bands, BANDS),
                    "mark0": ((marks & 1) * bit).sum(1, dtype=np.uint64).view(np.int64),
                    "mark1": ((marks >> 1 & 1) * bit).sum(1, dtype=np.uint64).view(np.int64),
                    "total": np.add.reduceat(weights.astype(float), starts[:-1]),
                    "bits": lists(toggled_bits(shingles, starts, shared.value), 2 * MAP_LONGS),
                }
            )

    columns = "node binary, bands array<long>, mark0 long, mark1 long, total double, bits array<long>"
    return docs.select("node", "text").transform(bounded_batches).mapInArrow(run, columns)


def _similar(by_slot) -> Callable:
    """Keeps the pairs of texts whose weighted Jaccard similarity is high enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text_a", 2_500_000):
            both = pa.chunked_array([batch.column(2), batch.column(3)]).dictionary_encode().combine_chunks()
            if isinstance(both, pa.ChunkedArray):
                both = both.chunk(0)
            code = both.indices.to_numpy().reshape(2, -1)
            shingles, counts, starts = shingle_counts(both.dictionary)
            weights = weigh(shingles, counts, by_slot.value)
            keep = np.zeros(batch.num_rows, bool)
            sums = np.add.reduceat(np.append(weights, 0), starts[:-1])
            for i, (a, b) in enumerate(code.T):
                x, y = slice(starts[a], starts[a + 1]), slice(starts[b], starts[b + 1])
                _, p, q = np.intersect1d(shingles[x], shingles[y], assume_unique=True, return_indices=True)
                common = np.minimum(weights[x][p], weights[y][q]).sum()
                keep[i] = common >= MIN_SIMILARITY * (sums[a] + sums[b] - common) - 1e-4
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def similar_pairs(pairs: DataFrame, docs: DataFrame, by_slot: np.ndarray) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose texts have a weighted Jaccard similarity of 0.8 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(by_slot)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialize(join_lookup(docs, nodes, ["node"], "left_semi").dropDuplicates(["node"]))
    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return materialize(
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").transform(bounded_batches).mapInArrow(_similar(shared), "a binary, b binary")
    )


def may_be_similar(p: str, q: str) -> Column:
    """Whether the maps of the rows aliased ``p`` and ``q`` allow a similarity of 0.8; never false for such a pair.

    Each bit in which they differ stands for a shingle that only one of them holds, of
    weight 1 or, in the second map, ``RARE_WEIGHT`` at least.
    """
    unlike = lambda first: " + ".join(f"bit_count({p}.bits[{i}] ^ {q}.bits[{i}])" for i in range(first, first + MAP_LONGS))
    return F.expr(f"{unlike(0)} + {RARE_WEIGHT}D * ({unlike(MAP_LONGS)}) <= {(1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)}D * ({p}.total + {q}.total) + 1e-3D")


def reached(links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node within three links of each.

    Nodes of one label are connected; connected ones may still differ in it.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    found = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    for _ in range(2):
        beyond = both.join(found.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node"))
        found = beyond.agg(F.min("label").alias("label"))
    return found.select("node", F.least("node", "label").alias("label"))


def _with_nodes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, doc_id, text, node)``: each row as it is beside its text's key, so no column name can clash."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))


def _classes(rows: DataFrame) -> DataFrame:
    """Texts of the classes with several rows: ``node, copies, first_id, class_id, class_rows, keeper``."""
    rows = rows.select("doc_id", "text", "node")
    by_slot = slot_weights(document_frequencies(rows))
    sketched = materialize(sketches(rows, by_slot).dropDuplicates(["node"]))

    members = sketched.select("node", "mark0", "mark1", F.explode("bands").alias("bucket"))
    first = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.min(F.struct(F.xxhash64("node", "bucket").alias("order"), "node", "mark0", "mark1")).alias("hub"),
    )
    shared = materialize(members.join(first.where("n > 1").select("bucket", "hub"), "bucket"))
    alike = F.expr(f"bit_count((mark0 ^ hub.mark0) | (mark1 ^ hub.mark1)) <= {MAX_UNLIKE_MARKS}")
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    pairs = materialize(shared.where(F.col("node") != F.col("hub.node")).where(alike).select(*pair("node", "hub.node")).distinct())
    links = similar_pairs(pairs, rows, by_slot)

    # Texts of one bucket that no chain of links has joined yet.
    rest = shared.select("node", "bucket").join(sketched.select("node", "total", "bits"), "node")
    near = (F.col("p.bucket") == F.col("q.bucket")) & (F.col("p.label") != F.col("q.label")) & may_be_similar("p", "q")
    meetings = MEETINGS
    while True:
        rest = rest.select("node", "bucket", "total", "bits").join(reached(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
        sizes = rest.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
        sizes = sizes.agg(F.sum("n").alias("n"), F.max_by("label", F.struct("n", "label")).alias("most"), F.count("*").alias("labels"))
        rest = materialize(rest.join(sizes.where("labels > 1").drop("labels"), "bucket"))
        # Of two texts with different labels, one at least has not the label that most have.
        # Texts of small hashes are met in all of their buckets, so the same pairs come up again.
        met = rest.where(F.shiftrightunsigned(F.xxhash64("node"), 11) * 2.0**-53 * F.col("n") < meetings)
        new = rest.where("label <> most").alias("p").join(met.alias("q"), near)
        new = materialize(new.select(*pair("p.node", "q.node")).distinct().join(pairs, ["a", "b"], "left_anti"))
        if not new.isEmpty():
            pairs = pairs.union(new)
            links = materialize(links.union(similar_pairs(new, rows, by_slot)))
        if rest.where(F.col("n") > meetings).isEmpty():
            break
        meetings *= MEETINGS
    found = connected_components(links)

    # Texts of marks only have no sketch, but their copies share a node all the same.
    copies = rows.where("text <> ''").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    grouped = copies.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = grouped.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_rows"),
        F.min_by("node", F.struct(F.isnull("first_id"), "first_id", "node")).alias("keeper"),
    )
    return materialize(grouped.join(classes.where("class_rows > 1"), "component").drop("component"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, class_id, class_rows)``: one row per input row with the smallest id of its class.

    A class is a set of texts connected by links of similarity 0.8 or more;
    equal texts always share one.  Texts of marks only have no shingles and are
    linked to equal texts alone; each null or empty text is a class of its own.  ``class_id`` of
    a class whose ids are all null is null.  Other columns are not read.

    Each bucket of a band first links its texts to one of them, another one in
    each band, so a group of n near copies costs n comparisons and not n
    squared.  Texts that share a bucket and are still apart after that meet a
    sample of it, those yet apart a larger one, and the last ones all of it, so no
    link is lost to the choice of the first text.  Only pairs whose bit maps allow
    the similarity are formed, see :func:`may_be_similar`.
    """
    rows = _with_nodes(docs, id_col, text_col)
    known = _classes(rows).select("node", "class_id", "class_rows")
    return rows.select("doc_id", "node").join(known, "node", "left").select(
        "doc_id",
        F.when(F.isnull("class_rows"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_rows", F.lit(1)).alias("class_rows"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each class.

    The row with the smallest id stays; of repeated rows that share this id and
    text, one.  Null and empty texts all stay.
    """
    rows = _with_nodes(docs, id_col, text_col)
    known = _classes(rows).select("node", "copies", "first_id", (F.col("node") == F.col("keeper")).alias("stays"))
    placed = rows.select("row", "doc_id", "node").join(known, "node", "left").where(F.coalesce("stays", F.lit(True)))
    alone = placed.where(F.coalesce("copies", F.lit(1)) == 1).select("row")
    repeated = placed.where((F.col("copies") > 1) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    return alone.union(repeated.dropDuplicates(["node"]).select("row")).select("row.*")
