"""Raw road-accident records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tabforge.sources.csv import DEFAULT_NULL_MARKERS, read_csv_with_header
from tabforge.sources.tables import read_table

# Columns of the raw accident records, in delivery order, with their types.
ACCIDENT_COLUMNS = [
    ("id", "string"),
    ("severity", "int"),
    ("start_time", "string"),
    ("end_time", "string"),
    ("start_lat", "double"),
    ("start_lng", "double"),
    ("end_lat", "double"),
    ("end_lng", "double"),
    ("distance_mi", "double"),
    ("description", "string"),
    ("number", "double"),
    ("street", "string"),
    ("city", "string"),
    ("county", "string"),
    ("state", "string"),
    ("zipcode", "string"),
    ("country", "string"),
    ("timezone", "string"),
    ("airport_code", "string"),
    ("weather_timestamp", "string"),
    ("temperature_f", "double"),
    ("wind_chill_f", "double"),
    ("humidity_pct", "double"),
    ("pressure_in", "double"),
    ("visibility_mi", "double"),
    ("wind_direction", "string"),
    ("wind_speed_mph", "double"),
    ("precipitation_in", "double"),
    ("weather_condition", "string"),
    ("amenity", "boolean"),
    ("bump", "boolean"),
    ("crossing", "boolean"),
    ("give_way", "boolean"),
    ("junction", "boolean"),
    ("no_exit", "boolean"),
    ("railway", "boolean"),
    ("roundabout", "boolean"),
    ("station", "boolean"),
    ("stop", "boolean"),
    ("traffic_calming", "boolean"),
    ("traffic_signal", "boolean"),
    ("turning_loop", "boolean"),
    ("sunrise_sunset", "string"),
    ("civil_twilight", "string"),
    ("nautical_twilight", "string"),
    ("astronomical_twilight", "string"),
    ("side", "string"),
]

_TYPES = {"string": StringType(), "int": IntegerType(), "double": DoubleType(), "boolean": BooleanType()}
ACCIDENT_SCHEMA = StructType([StructField(n, _TYPES[t], True) for n, t in ACCIDENT_COLUMNS])

def read_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``accidents`` table, columns as delivered."""
    return read_table(spark, tables_dir, "accidents")


def read_accident_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = ACCIDENT_SCHEMA,
    null_markers: Sequence[str] = DEFAULT_NULL_MARKERS,
) -> DataFrame:
    """Read an accident CSV export with a header, typed by the raw schema unless told otherwise."""
    return read_csv_with_header(spark, path, schema, null_markers)
