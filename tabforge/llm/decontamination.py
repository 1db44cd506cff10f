"""Find benchmark passages in documents by a prefix-filtered containment join.

A benchmark item is cut into windows of 13 words.  A document contains a window
when all its words stand there in order, so it must also contain the window's
rarest five-word shingle: with full containment asked for, a prefix of one
shingle is enough.  Only that shingle is joined; its position in the window and
the lengths then bound where the window can lie, and the words there are
compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.text import WORD_PATTERN
from tabforge.session import join_lookup, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# A document is contaminated when at least one word in 20 lies in a window.
HIT_SHARE = 20
# Windows sent to the executors at once, at most about 200 bytes each.
WINDOWS_PER_BLOCK = 100_000


def words(text: str) -> Column:
    """The words of a text column after lower-casing A-Z; none for null."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0))


def _shingle(start: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *[F.get("words", start + k) for k in range(width)])


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(key, width, offset, span, window, items)``: distinct windows with their rarest shingle.

    ``key`` hashes the shingle of ``width`` words at ``offset``; rarity counts
    the windows that hold a shingle, which also bounds how many windows one
    place in a document can meet.  Items without words have no windows.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(text_col).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))))
    windows = (
        items.select("item", "words", starts.alias("at"))
        .groupBy(F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("words"))
        .agg(F.collect_set("item").alias("items"))
        .withColumn("span", F.size("words"))
        .withColumn("width", F.least("span", F.lit(SHINGLE_WORDS)))
    )
    by_width = F.coalesce(*[F.when(F.col("width") == k, _shingle(F.col("offset"), k)) for k in range(1, SHINGLE_WORDS + 1)])
    shingles = windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - F.col("width")))).withColumn("key", by_width)
    held = shingles.withColumn("holders", F.count("*").over(Window.partitionBy("key")))
    return (
        held.groupBy(F.col("words").alias("window"))
        .agg(F.min(F.struct("holders", "key", "offset", "width", "span")).alias("rarest"), F.first("items").alias("items"))
        .select("rarest.key", "rarest.width", "rarest.offset", "rarest.span", "window", "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the items found, sorted as strings.  Null and empty texts have
    no words and are clean.  Repeated rows are judged one by one.  Other columns are not read.

    Documents are read once for each block of windows and never shuffled before
    the join; a block is small enough to be sent to every task.
    """
    windows = materialize(benchmark_windows(benchmark))
    widths = sorted(r.width for r in windows.select("width").distinct().collect()) or [SHINGLE_WORDS]
    blocks = max(1, math.ceil(windows.count() / WINDOWS_PER_BLOCK))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), words(text_col).alias("words")
    )
    places = rows.select("row_id", "doc_id", "words", F.posexplode_outer("words").alias("pos", "word")).drop("word")
    keys = [_shingle(F.col("pos"), w) for w in widths]
    places = places.withColumn("key", keys[0]) if len(keys) == 1 else places.withColumn("key", F.explode(F.array(*keys)))
    at = F.col("pos") - F.col("offset")
    fits = (at >= 0) & (at + F.col("span") <= F.size("words"))
    same = F.when(fits, F.slice("words", F.greatest(at + 1, F.lit(1)), F.col("span")) == F.col("window"))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.hash("key"), F.lit(blocks)) == block).withColumnRenamed("key", "rare")
        # The first word of a document, or the lack of one, stands for the document itself.
        hits = places.join(F.broadcast(part), (F.col("key") == F.col("rare")) & same, "left").where(
            F.isnotnull("window") | (F.coalesce("pos", F.lit(0)) == 0)
        )
        hits = hits.select(
            "row_id", "doc_id", F.size("words").alias("n_words"),
            F.when(F.isnotnull("window"), F.struct(at.alias("start"), (at + F.col("span")).alias("end"))).alias("hit"), "items",
        )
        found = hits if found is None else found.union(hits)
    step = lambda done, hit: F.struct(
        (done.n + F.greatest(hit.end - F.greatest(hit.start, done.end), F.lit(0))).alias("n"), F.greatest(done.end, hit.end).alias("end")
    )
    covered = F.aggregate(F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda done: done.n)
    judged = (
        found.groupBy("row_id")
        .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
        .select(
            "row_id", "doc_id", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))
    )
    return judged.drop("row_id")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that are not contaminated.

    The verdict follows from the text, so rows are matched by a digest of it and
    rows that share an id are kept apart.
    """
    rows = docs.select(F.struct("*").alias("row"), F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("node"))
    judged = contamination(docs.select(F.md5(text_col).alias("node"), F.col(text_col).alias("text")), benchmark, "node")
    bad = materialize(judged.where("contaminated").select(F.col("doc_id").alias("node")).distinct())
    return join_lookup(rows, bad, ["node"], "left_anti").select("row.*")
