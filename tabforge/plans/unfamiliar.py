"""Connections whose values are unusual among normal traffic, found without training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.cumulative import running_totals
from tabforge.plans.captures import LATER_LINES
from tabforge.plans.connections import valid_connections
from tabforge.session import join_lookup, materialize
from tabforge.sources.connection_lines import parse_connection_lines
from tabforge.sources.tables import read_table

# Scores that differ by less than this count as equal.
SCORE_TOLERANCE = 1e-9
# More than a row has slots.
SLOTS = 1 << 16


def value_rarities(normal: DataFrame, later: DataFrame) -> DataFrame:
    """``(slot, value, fewer, rarity)`` of every value that either table has in ``features``.

    A value is rare if few normal rows, ``fewer``, lie on one side of it.  Values are
    counted first and then summed up in ranges, so no slot is bound to one task.
    """
    side = lambda df, n: df.select(F.posexplode("features").alias("slot", "value"), F.lit(n).alias("n"))
    counts = side(normal, 1).union(side(later, 0)).groupBy("slot", "value").agg(F.sum("n").alias("n"))
    ranges = materialize(counts.repartitionByRange("slot", "value").withColumn("range", F.spark_partition_id()))
    preceding = Window.partitionBy("slot").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("slot", "range").agg(F.sum("n").alias("held")).select(
        "slot", "range", F.coalesce(F.sum("held").over(preceding), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("slot")).alias("total"),
    )
    running = Window.partitionBy("slot", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("within", F.sum("n").over(running)).join(offsets, ["slot", "range"])
    up_to = F.col("before") + F.col("within")
    fewer = F.least(up_to, F.col("total") - up_to + F.col("n"))
    return summed.select("slot", "value", fewer.alias("fewer"), F.log((F.col("total") + 1) / (fewer + 1)).alias("rarity"))


def unfamiliar_rows(normal: DataFrame, later: DataFrame) -> DataFrame:
    """``(line_no, source_file, score, slot, alarm_rate)`` for each row of ``later``.

    ``score`` sums the rarities of a row's values and ``slot`` holds the rarest.
    ``alarm_rate`` is the share of normal rows that score as high: the false
    alarms of a threshold set there.  Without normal rows it is null and scores are 0.
    """
    lines = normal.select(F.lit(False).alias("later"), F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("source_file"), "features")
    lines = lines.union(later.select(F.lit(True), "line_no", "source_file", "features"))
    # The row number keeps repeated rows apart.
    keys = ["later", "line_no", "source_file", "row"]
    values = lines.withColumn("row", F.monotonically_increasing_id()).select(*keys, F.posexplode("features").alias("slot", "value"))
    # The rarest value has the fewest rows on its side.  As one number with its slot it is
    # found by hashing; a structure would have every value of a task sorted in memory.
    rarest = F.min(F.col("fewer") * SLOTS + F.col("slot"))
    scored = materialize(
        join_lookup(values, value_rarities(normal, later), ["slot", "value"], "inner").groupBy(*keys).agg(
            F.sum("rarity").alias("score"), (rarest % SLOTS).cast("int").alias("slot")
        )
    )
    level = F.when(F.col("later"), F.col("score") - SCORE_TOLERANCE).otherwise(F.col("score"))
    levels = scored.groupBy(level.alias("level")).agg(F.count_if(~F.col("later")).alias("n"))
    alarms = materialize(running_totals(levels, "level", ["n"]).select("level", "cum_n"))
    levels.unpersist()
    total = scored.where(~F.col("later")).count()
    return scored.where("later").withColumn("level", level).join(alarms, "level").select(
        "line_no", "source_file", "score", "slot", F.try_divide("cum_n", F.lit(total)).alias("alarm_rate")
    )


def unfamiliar_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the later capture, scored by how unusual they are among normal lines of the first one."""
    later = parse_connection_lines(read_table(spark, tables_dir, LATER_LINES), keep=("line_no", "source_file"))
    return unfamiliar_rows(valid_connections(spark, tables_dir).where("label = 0"), later)
