"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times.  Documents are laid on a line, each as long as its expected copies, and
one random offset is added; a document is taken once for each whole number
that its stretch crosses.  Lying in order of size, a source's taken words differ
from its target by no more than about its largest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import join_lookup

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
# No document is taken more often than this.
MAX_COPIES = 3
SEED = 17
# Documents of one source and size are dealt to so many groups, each numbered alone.
SLOTS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target, rate, offset)`` from ``(source, size)`` rows.

    Sources take the weights in turn, in order of code points with null last,
    and share the sum of all sizes.  A target stops at ``max_copies`` times its
    source's size and the excess goes to the others by weight.  With sources
    sorted by size over weight, the share of one unit of weight is the largest
    of (total - limits of the sources before) / (weights from here on).
    """
    everything, in_order = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    fills = Window.partitionBy(F.lit(0)).orderBy("fills_at", F.asc_nulls_last("source"))
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("unit", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("unit", F.max("unit").over(everything))
        .withColumn("target", F.least("limit", F.col("unit") * F.col("weight")))
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
            (F.pmod(F.xxhash64(F.lit(SEED), "source"), F.lit(1 << 16)) / F.lit(1 << 16)).alias("offset"),
        )
    )


def mixed_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(row, doc_id, size, source_size, target, copies)`` for each row of ``docs``.

    ``size`` counts words (null: 0), ``copies`` how often the mix takes the row,
    from 0 to ``MAX_COPIES``.  Rows without words are never taken.  A null source is a source of its own.  Reruns on the same rows
    agree; ``row`` holds all columns, so other columns may have any name.

    Positions in the line are running counts: a small table counts the documents
    of each (source, size, slot) and gives each such group its place, and rows
    are numbered only within their group, so a source with a third of all rows
    is numbered by many tasks.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), id_col, text_col).alias("order"),
    ).withColumn("slot", F.pmod("order", F.lit(SLOTS)))
    sources = source_targets(rows)
    groups = rows.groupBy("source", "size", "slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("size", "slot").rowsBetween(Window.unboundedPreceding, -1)
    places = groups.select(
        F.coalesce("source", F.lit("")).alias("s"), F.isnull("source").alias("no_source"), "size", "slot",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
    )
    key = ["s", "no_source", "size", "slot"]
    keyed = rows.withColumns({"s": F.coalesce("source", F.lit("")), "no_source": F.isnull("source")}).drop("source")
    totals = sources.withColumns({"s": F.coalesce("source", F.lit("")), "no_source": F.isnull("source")}).drop("source")
    numbered = keyed.withColumn("number", F.row_number().over(Window.partitionBy(*key).orderBy("order", "doc_id")))
    placed = join_lookup(numbered.join(places, key), totals, ["s", "no_source"], "inner")
    end = (F.col("start") + F.col("number")) * F.col("rate") + F.col("offset")
    begin = (F.col("start") + F.col("number") - 1) * F.col("rate") + F.col("offset")
    copies = F.least(F.floor(end) - F.floor(begin), F.ceil("rate")).cast("int")
    return placed.select(
        "row", "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, copies).otherwise(0).alias("copies")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mixed_copies(docs, id_col, text_col, source_col).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
