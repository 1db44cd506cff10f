"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabforge.functions import (
    binary_label,
    calendar_columns,
    class_code,
    contains_flag,
    keyword_flag,
    leading_int,
    nan_to_null,
    night_flag,
    parse_wallclock,
    recode_values,
    severity_class,
    trim_to_null,
)
from tabforge.presets import WEATHER_KEYWORDS, WIND_FLAGS, WIND_RECODE


def test_parse_wallclock_accepts_exact_layout_only(spark):
    rows = [
        ("2016-01-01 16:27:57",),
        ("2016-01-01 16:27:57.000000000",),
        ("2020-02-29 23:59:59.1234567",),
        ("2021-02-30 10:00:00",),
        ("2020-01-01 24:00:00",),
        ("2020-01-01T01:00:00",),
        (" 2020-01-01 01:00:00",),
        ("2020-01-01 01:00:00.",),
        ("",),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_wallclock("s")).collect()]
    assert got[0] == dt.datetime(2016, 1, 1, 16, 27, 57)
    assert got[1] == dt.datetime(2016, 1, 1, 16, 27, 57)
    assert got[2] == dt.datetime(2020, 2, 29, 23, 59, 59, 123456)
    assert got[3:] == [None] * 7


def test_calendar_parts_and_fixed_calendar_day(spark):
    rows = [("2024-01-01 00:00:00",), ("2020-02-29 13:00:00",), ("2020-03-01 00:00:00",), ("2020-12-31 23:00:00",),
            ("2019-12-31 05:00:00",)]
    df = spark.createDataFrame(rows, "s string").withColumn("ts", parse_wallclock("s"))
    got = df.select(*[c.alias(n) for n, c in calendar_columns("ts").items()]).collect()
    assert got[0]["Weekday"] == 0 and got[0]["Day"] == 1
    assert [r["Day"] for r in got[1:]] == [60, 60, 365, 365]
    assert got[1]["Hour"] == 13 and got[1]["Month"] == 2 and got[1]["Year"] == 2020


def test_wind_recode_and_flags(spark):
    rows = [("NNE",), ("CALM",), ("VAR",), ("SW",), (None,), ("North",), ("nne",)]
    df = spark.createDataFrame(rows, "w string").withColumn("wind", recode_values("w", WIND_RECODE))
    out = df.select("wind", *[contains_flag("wind", f).alias(f) for f in WIND_FLAGS]).collect()
    assert out[0]["wind"] == "North" and out[0]["North"] == 1.0
    assert out[1]["Calm"] == 1.0 and sum(out[1][f] for f in WIND_FLAGS) == 1.0
    assert out[2]["wind"] == "Variable" and out[2]["Variable"] == 1.0
    assert sum(out[3][f] for f in WIND_FLAGS) == 0.0
    assert sum(out[4][f] for f in WIND_FLAGS) == 0.0
    assert out[6]["wind"] == "nne" and sum(out[6][f] for f in WIND_FLAGS) == 0.0


def test_weather_keyword_flags_overlap(spark):
    rows = [("Snow Grains",), ("Heavy T-Storm",), ("Squalls",), ("Haze",), (None,),
            ("Thunderstorms and Rain",), ("  FAIR ",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(*[keyword_flag("c", k).alias(f) for f, k in WEATHER_KEYWORDS.items()]).collect()

    def on(r):
        return {f for f in WEATHER_KEYWORDS if r[f] == 1.0}

    assert on(out[0]) == {"Raining", "Snowing"}
    assert on(out[1]) == {"Heavy_Rain"}
    assert on(out[2]) == {"Heavy_Snow"}
    assert on(out[3]) == set()
    assert on(out[4]) == set()
    assert on(out[5]) == {"Raining", "Heavy_Rain"}
    assert on(out[6]) == {"Clear"}


def test_leading_int_postal_codes(spark):
    rows = [("43068-3402",), ("02134",), ("9O210",), ("UNKNOWN",), ("",), (" 12345",), (None,),
            ("-1234",), ("99999999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "z string").select(leading_int("z")).collect()]
    assert got == [43068, 2134, 9, None, None, None, None, None, None]


def test_labels_and_classes(spark):
    df = spark.createDataFrame([("normal",), ("Normal",), ("normal.",), ("normal ",), ("flood",)], "c string")
    assert [r[0] for r in df.select(binary_label("c")).collect()] == [0.0, 1.0, 1.0, 1.0, 1.0]
    sev = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (-1,), (None,)], "s int")
    assert [r[0] for r in sev.select(severity_class("s")).collect()] == [
        "Moderate", "Moderate", "Major", "Severe", "5", "-1", None
    ]
    cls = spark.createDataFrame([("Minor",), ("Moderate",), ("Major",), ("Severe",), ("major",)], "c string")
    assert [r[0] for r in cls.select(class_code("c")).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_night_flag_trim_and_nan(spark):
    df = spark.createDataFrame([("Night",), ("Day",), (None,), ("NIGHT",)], "c string")
    assert [r[0] for r in df.select(night_flag("c")).collect()] == [1, 0, 0, 1]
    t = spark.createDataFrame([("  a b \t",), ("   ",), ("",), (None,), ("x",)], "c string")
    assert [r[0] for r in t.select(trim_to_null("c")).collect()] == ["a b", None, None, None, "x"]
    n = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in n.select(nan_to_null("x")).collect()] == [None, 1.5, None]
    assert F is not None
