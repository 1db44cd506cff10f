"""Missing weather of an accident taken from the latest earlier reading at its airport."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.cumulative import in_ranges, range_cuts
from tabforge.plans.accidents import accident_ingest
from tabforge.presets import WEATHER_MEASURES
from tabforge.session import join_lookup, materialize

# Accidents and readings that one task puts in order, at most about so many.
ROWS_PER_RANGE = 1_000_000


def carry_weather_forward(accidents: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``(id, airport_code, start_time, <measures>, oldest_reading)`` of clean accidents.

    A missing measure takes the latest reading of it at the same airport that is
    not later than the accident's start, the mean if accidents report several for that time.
    ``oldest_reading`` is the time of the oldest reading used.

    Time is cut into ranges of about equally many rows, so a busy airport is
    worked on by many tasks.  Each range carries its readings forward, and a small table
    brings in the last ones of the ranges before it.
    """
    rows = materialize(accidents.select("id", "airport_code", "start_time", "weather_timestamp", *WEATHER_MEASURES))
    lacking = F.col("airport_code").isNotNull() & reduce(lambda a, b: a | b, [F.isnull(m) for m in WEATHER_MEASURES])
    # A reading is its time and value; readings of one time are pooled first.
    readings = rows.where("airport_code is not null and weather_timestamp is not null").groupBy("airport_code", F.col("weather_timestamp").alias("at"))
    readings = readings.agg(*[F.avg(m).alias(m) for m in WEATHER_MEASURES])
    named = {m: f"{m}_reading" for m in WEATHER_MEASURES}
    readings = readings.select("airport_code", "at", *[F.when(F.isnotnull(m), F.struct("at", F.col(m).alias("value"))).alias(name) for m, name in named.items()])
    asking = rows.where(lacking).drop("weather_timestamp").withColumn("at", F.col("start_time"))
    events = readings.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    day = F.datediff(F.col("at").cast("date"), F.lit("1970-01-01").cast("date")).cast("double")
    second = F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    events = events.withColumn("moment", day * 86400 + second)
    ranges = max(1, math.ceil(2 * rows.count() / rows_per_range))
    events = in_ranges(events, "moment", range_cuts(events, "moment", ranges))

    so_far = Window.partitionBy("airport_code", "range").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumns({name: F.last(name, ignorenulls=True).over(so_far) for name in named.values()}).where("asks")
    # Structs compare by time first.
    lasts = events.where("not asks").groupBy("airport_code", "range").agg(*[F.max(name).alias(name) for name in named.values()])
    # A range that only asks needs what came before it, too.
    lasts = events.select("airport_code", "range").distinct().join(lasts, ["airport_code", "range"], "left")
    before = Window.partitionBy("airport_code").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    brought = lasts.select("airport_code", "range", *[F.last(name, ignorenulls=True).over(before).alias(f"{name}_before") for name in named.values()])
    found = join_lookup(within, brought, ["airport_code", "range"])

    used = {m: F.when(F.isnull(m), F.coalesce(name, f"{name}_before")) for m, name in named.items()}
    filled = found.select(
        "id", "airport_code", "start_time", *[F.coalesce(F.col(m), reading["value"]).alias(m) for m, reading in used.items()],
        F.least(*[reading["at"] for reading in used.values()]).alias("oldest_reading"),
    )
    whole = rows.where(~lacking).drop("weather_timestamp").withColumn("oldest_reading", F.lit(None).cast("timestamp_ntz"))
    return filled.unionByName(whole)


def accident_weather_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing weather measures filled with the latest earlier reading at the same airport."""
    return carry_weather_forward(accident_ingest(spark, tables_dir))
