"""Queries over the raw road-accident table: features, profiles and severity breakdowns.

All of them read ``accidents`` and derive everything with built-in
expressions; Catalyst prunes the scan to the columns each query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tabforge.functions import (
    bool_to_double,
    calendar_columns,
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
from tabforge.operators.encode import fill_from_means, frequency_rank_encode, group_means, impute_group_mean
from tabforge.operators.select import drop_null_rows
from tabforge.operators.quantiles import exact_percentile_disc
from tabforge.operators.profile import (
    cardinality_estimates,
    distinct_with_counts,
    group_counts,
    long_value_counts,
    measure_quantiles,
    null_counts,
    pivot_counts,
    rank_by_count,
    string_columns,
    token_vocabulary,
    value_counts,
)
from tabforge.presets import (
    CALENDAR_COLUMNS,
    CATEGORY_COLUMNS,
    KEPT_ROAD_FLAGS,
    ROAD_FLAGS,
    SEVERITY_FEATURES,
    TWILIGHT_COLUMNS,
    WEATHER_KEYWORDS,
    WEATHER_MEASURES,
    WEATHER_TOKEN_SEPARATORS,
    WIND_FLAGS,
    WIND_RECODE,
)
from tabforge.session import join_lookup, materialize
from tabforge.sources.accidents import read_accidents

IMPUTATION_KEYS = ["airport_code", "Month"]


# ---------------------------------------------------------------- row-level features


def with_calendar(df: DataFrame, ts_source: str = "start_time", ts: str = "ts") -> DataFrame:
    """Add the parsed wall-clock timestamp ``ts`` and its calendar parts."""
    out = df.withColumn(ts, parse_wallclock(ts_source))
    return out.withColumns(calendar_columns(ts))


def wind_columns(wind_direction: str = "wind_direction") -> dict[str, Column]:
    """Recoded wind direction ``wind`` and the six wind flags."""
    wind = recode_values(wind_direction, WIND_RECODE)
    cols = {"wind": wind}
    cols.update({flag: contains_flag(wind, flag) for flag in WIND_FLAGS})
    return cols


def weather_columns(condition: str = "weather_condition") -> dict[str, Column]:
    """The seven overlapping weather keyword flags."""
    return {flag: keyword_flag(condition, words) for flag, words in WEATHER_KEYWORDS.items()}


def twilight_columns() -> dict[str, Column]:
    """Integer night flags replacing the four day/night columns."""
    return {c: night_flag(c) for c in TWILIGHT_COLUMNS}


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, Month, Weekday (Monday 0), fixed-calendar Day and Hour from each start time."""
    df = with_calendar(read_accidents(spark, tables_dir))
    return df.select("id", "ts", *CALENDAR_COLUMNS)


def wind_direction_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind codes folded into cardinal names, then six 0/1 wind flags."""
    df = read_accidents(spark, tables_dir).withColumns(wind_columns())
    return df.select("id", "wind_direction", "wind", *WIND_FLAGS)


def weather_keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven overlapping 0/1 weather flags from keywords of the condition text."""
    df = read_accidents(spark, tables_dir).withColumns(weather_columns())
    return df.select("id", "weather_condition", *WEATHER_KEYWORDS.keys())


def postal_code_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code text to the integer of its leading digits."""
    df = read_accidents(spark, tables_dir)
    return df.select("id", "zipcode", leading_int("zipcode").alias("zip_code"))


def side_frequency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road side replaced by its 0-based frequency rank."""
    df = read_accidents(spark, tables_dir).select("id", "side")
    return frequency_rank_encode(df, "side", out="side_code").select("id", "side", "side_code")


def twilight_night_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four day/night columns as integer night flags."""
    df = read_accidents(spark, tables_dir)
    return df.select("id", *[night_flag(c).alias(c) for c in TWILIGHT_COLUMNS])


def severity_class_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric severity mapped to the class names the forest predicts."""
    df = read_accidents(spark, tables_dir)
    return df.select("id", "severity", severity_class("severity").alias("severity_class"))


def road_flags_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve road-feature booleans as 0.0/1.0 doubles."""
    df = read_accidents(spark, tables_dir)
    return df.select("id", *[bool_to_double(c).alias(c) for c in ROAD_FLAGS])


# ---------------------------------------------------------------- imputation


def group_mean_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing weather measures filled with their airport-and-month mean, pooled over years."""
    df = with_calendar(read_accidents(spark, tables_dir))
    filled = impute_group_mean(df, IMPUTATION_KEYS, WEATHER_MEASURES)
    return filled.select("id", "airport_code", "Month", *WEATHER_MEASURES)


def airport_month_weather_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill table: accidents and mean of each weather measure per airport and month."""
    df = with_calendar(read_accidents(spark, tables_dir))
    means = group_means(df, IMPUTATION_KEYS, WEATHER_MEASURES, prefix="mean_")
    return means.select(
        "airport_code", "Month", F.col("rows").cast("bigint"), *[f"mean_{m}" for m in WEATHER_MEASURES]
    )


def imputation_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather values missing before and after the group-mean fill, per measure."""
    df = with_calendar(read_accidents(spark, tables_dir)).select(
        *IMPUTATION_KEYS, *WEATHER_MEASURES
    )
    means = group_means(df, IMPUTATION_KEYS, WEATHER_MEASURES, prefix="_fill_").drop("rows")
    joined = join_lookup(df, means, on=IMPUTATION_KEYS, how="left")
    aggs = []
    for i, m in enumerate(WEATHER_MEASURES):
        missing = F.col(m).isNull() | F.isnan(m)
        aggs.append(F.count_if(missing).alias(f"_b{i}"))
        aggs.append(
            F.count_if(F.coalesce(nan_to_null(m), F.col(f"_fill_{m}")).isNull()).alias(f"_a{i}")
        )
    totals = joined.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_b{i}").alias("missing_before"),
                F.col(f"_a{i}").alias("missing_after"),
            )
            for i, m in enumerate(WEATHER_MEASURES)
        ]
    )
    return totals.select(F.inline(entries))


# ---------------------------------------------------------------- profiles


def accident_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN counts of every column of the raw table."""
    return null_counts(read_accidents(spark, tables_dir))


def severity_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per severity and year."""
    df = with_calendar(read_accidents(spark, tables_dir))
    return group_counts(df, ["severity", "Year"]).select("severity", "Year", "n")


def severity_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year by severity matrix of counts, one column per severity 1 to 4."""
    df = with_calendar(read_accidents(spark, tables_dir))
    return pivot_counts(df, "Year", "severity", [1, 2, 3, 4], prefix="severity_")


def severity_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each severity, most frequent first."""
    return value_counts(read_accidents(spark, tables_dir), "severity").select("severity", "n", "rank")


def severity_share_by_year(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = tuple(range(2016, 2022))
) -> DataFrame:
    """Severity counts and shares within each listed year."""
    df = with_calendar(read_accidents(spark, tables_dir))
    counts = group_counts(df.where(F.col("Year").isin(list(years))), ["Year", "severity"])
    w = Window.partitionBy("Year")
    return counts.select(
        "Year", "severity", "n", (F.col("n") / F.sum("n").over(w)).alias("share")
    )


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts and ranks of the categorical columns the preparation encodes."""
    return long_value_counts(read_accidents(spark, tables_dir), CATEGORY_COLUMNS)


def weather_condition_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct weather condition texts, compared exactly, with their counts."""
    return distinct_with_counts(read_accidents(spark, tables_dir), "weather_condition")


def weather_token_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct word tokens of the distinct weather condition phrases."""
    return token_vocabulary(
        read_accidents(spark, tables_dir), "weather_condition", WEATHER_TOKEN_SEPARATORS
    )


def accident_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: number of copies and of distinct variants.

    Only the id column is shuffled to find repeated ids; whole rows are
    compared just for those ids, after a size-checked join.  Identical rows
    collapse on the map side, so a heavily repeated id costs little.
    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    df = read_accidents(spark, tables_dir)
    repeated = (
        df.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = join_lookup(df, repeated.select("id"), on=["id"], how="left_semi")
    variants = rows.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return variants.groupBy("id").agg(
        F.sum("_c").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("variants")
    )


def _severity_stats(n: str = "n") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(n),
        F.avg("severity").alias("mean_severity"),
        F.avg(F.when(F.col("severity") == 4, 1.0).otherwise(0.0)).alias("severe_share"),
    ]


def severity_by_weather_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity counts and shares among accidents under each weather flag.

    One aggregation per severity level counts all seven flags at once (no
    row is repeated per flag); the small result is then unpivoted.
    """
    df = read_accidents(spark, tables_dir).where(F.col("severity").isNotNull())
    flags = list(WEATHER_KEYWORDS.items())
    per_severity = df.groupBy("severity").agg(
        *[
            F.count_if(keyword_flag("weather_condition", words) == 1.0).alias(f"_f{i}")
            for i, (_, words) in enumerate(flags)
        ]
    )
    entries = F.array(
        *[F.struct(F.lit(flag).alias("flag"), F.col(f"_f{i}").alias("n")) for i, (flag, _) in enumerate(flags)]
    )
    counts = per_severity.select("severity", F.inline(entries)).where(F.col("n") > 0)
    w = Window.partitionBy("flag")
    return counts.select(
        "flag",
        "severity",
        F.sum("n").over(w).alias("flagged"),
        "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
    )


def severity_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts, mean severity and share of the worst level by weekday and hour."""
    df = with_calendar(read_accidents(spark, tables_dir))
    rows = df.where(F.col("Weekday").isNotNull() & F.col("severity").isNotNull())
    return rows.groupBy("Weekday", "Hour").agg(*_severity_stats())


def severity_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per state and year with mean severity and share of the worst level."""
    df = with_calendar(read_accidents(spark, tables_dir))
    rows = df.where(F.col("state").isNotNull() & F.col("Year").isNotNull() & F.col("severity").isNotNull())
    return rows.groupBy("state", "Year").agg(*_severity_stats())


def accident_weekly_severity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, mean severity and share of the worst level per state and ISO week of the start time.

    ``week_year`` is the ISO week-numbering year, so the first days of January
    can belong to the last week of the previous year.
    """
    df = read_accidents(spark, tables_dir).withColumn("ts", parse_wallclock("start_time"))
    rows = df.where(F.col("state").isNotNull() & F.col("ts").isNotNull() & F.col("severity").isNotNull())
    return rows.groupBy(
        "state",
        F.expr("extract(YEAROFWEEK FROM ts)").cast("int").alias("week_year"),
        F.weekofyear("ts").cast("int").alias("week"),
    ).agg(*_severity_stats())


def top_airports_by_accidents(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` airports with the most accidents, their severity mix and precipitation gaps.

    The share denominator (all rows, null airport included) comes from the
    same aggregation, via a window over the per-airport table.
    """
    df = read_accidents(spark, tables_dir)
    per_airport = df.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("n"),
        (
            F.count_if(F.col("severity") == 4) / F.count("severity")
        ).alias("severe_share"),
        F.avg(
            F.when(F.col("precipitation_in").isNull() | F.isnan("precipitation_in"), 1.0).otherwise(0.0)
        ).alias("missing_precipitation"),
    )
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    with_share = per_airport.withColumn("share", F.col("n") / total).where(
        F.col("airport_code").isNotNull()
    )
    ranked = with_share.withColumn("rank", rank_by_count(with_share, "n", "airport_code"))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "airport_code", "n", "share", "severe_share", "missing_precipitation"
    )


def night_vs_day_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity by day and by night under each of the four twilight definitions.

    All eight (definition, night) groups are summed in one global
    aggregation (no row is repeated per definition), then unpivoted.
    """
    df = read_accidents(spark, tables_dir).where(F.col("severity").isNotNull())
    aggs, entries = [], []
    for i, c in enumerate(TWILIGHT_COLUMNS):
        for night in (0, 1):
            hit = night_flag(c) == night
            key = f"{i}_{night}"
            aggs += [
                F.count_if(hit).alias(f"_n{key}"),
                F.sum(F.when(hit, F.col("severity"))).alias(f"_s{key}"),
                F.count_if(hit & (F.col("severity") == 4)).alias(f"_w{key}"),
            ]
            entries.append(
                F.struct(
                    F.lit(c).alias("definition"),
                    F.lit(night).alias("night"),
                    F.col(f"_n{key}").alias("n"),
                    (F.col(f"_s{key}") / F.col(f"_n{key}")).alias("mean_severity"),
                    (F.col(f"_w{key}") / F.col(f"_n{key}")).alias("severe_share"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*entries))).where(F.col("n") > 0)


def road_feature_severity_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more or less often accidents near each road feature are severe (3 or 4)."""
    df = read_accidents(spark, tables_dir).where(F.col("severity").isNotNull())
    severe = F.col("severity") >= 3
    features = [*ROAD_FLAGS, "turning_loop"]
    aggs = []
    for i, f in enumerate(features):
        aggs += [
            F.count_if(F.col(f)).alias(f"_w{i}"),
            F.count_if(~F.col(f)).alias(f"_o{i}"),
            F.count_if(F.col(f) & severe).alias(f"_sw{i}"),
            F.count_if(~F.col(f) & severe).alias(f"_so{i}"),
        ]
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"_w{i}").alias("n_with"),
                F.col(f"_o{i}").alias("n_without"),
                F.try_divide(F.col(f"_sw{i}"), F.col(f"_w{i}")).cast("double").alias("severe_with"),
                F.try_divide(F.col(f"_so{i}"), F.col(f"_o{i}")).cast("double").alias("severe_without"),
            )
            for i, f in enumerate(features)
        ]
    )
    return totals.select(F.inline(entries)).withColumn(
        "lift",
        F.when(F.col("severe_without") != 0, F.col("severe_with") / F.col("severe_without")),
    )


def accident_duration_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic impact in minutes per severity: count, mean, lower median and maximum.

    The median is exact and computed by ``exact_percentile_disc``, which never
    gathers a severity level's durations in one task.
    """
    df = read_accidents(spark, tables_dir)
    start = parse_wallclock("start_time")
    end = parse_wallclock("end_time")
    micros = F.timestamp_diff("MICROSECOND", start, end)
    minutes = (micros / F.lit(60_000_000.0)).alias("minutes")
    rows = df.select("severity", minutes).where(
        F.col("severity").isNotNull() & F.col("minutes").isNotNull()
    )
    stats = rows.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    median = exact_percentile_disc(rows, ["severity"], "minutes", 0.5, out="median_minutes")
    return stats.join(median, on="severity", how="left").select(
        "severity", "n", "mean_minutes", "median_minutes", "max_minutes"
    )


def weather_measure_quantiles(
    spark: SparkSession,
    tables_dir: str,
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
) -> DataFrame:
    """Approximate quantiles of each raw weather measure, to spot outliers before imputation."""
    return measure_quantiles(
        read_accidents(spark, tables_dir), [*WEATHER_MEASURES, "wind_chill_f"], probabilities
    )


def accident_cardinality_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every text column, with exact non-null counts."""
    df = read_accidents(spark, tables_dir)
    return cardinality_estimates(df, string_columns(df))


def accidents_of_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Raw rows whose start time falls in ``year``, columns unchanged.

    The text prefix test is pushed into the Parquet scan (row groups of other
    years are skipped); the exact parse then confirms each row.
    """
    df = read_accidents(spark, tables_dir)
    prefix = F.col("start_time").startswith(f"{year:04d}-")
    return df.where(prefix & (F.year(parse_wallclock("start_time")) == year))


def accident_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` accidents by start time (unparseable last), then id."""
    df = read_accidents(spark, tables_dir).withColumn("ts", parse_wallclock("start_time"))
    first = df.orderBy(F.asc_nulls_last("ts"), F.asc("id")).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("ts"), F.asc("id"))
    return first.select(
        F.row_number().over(w).cast("int").alias("row"), "id", "ts", "severity", "state", "weather_condition"
    )


# ---------------------------------------------------------------- clean ingest


def accident_validity(df: DataFrame) -> Column:
    """Reason a raw row is rejected, or null when it is valid."""
    return (
        F.when(parse_wallclock("start_time").isNull(), F.lit("bad_start_time"))
        .when(parse_wallclock("end_time").isNull(), F.lit("bad_end_time"))
        .when(F.col("severity").isNull() | ~F.col("severity").between(1, 4), F.lit("bad_severity"))
    )


def clean_accident_columns(df: DataFrame) -> list[Column]:
    """Typed, trimmed columns in table order: times parsed, NaN as null, blank text as null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in ("start_time", "end_time", "weather_timestamp"):
            out.append(parse_wallclock(c).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(nan_to_null(c).alias(f.name))
        elif isinstance(f.dataType, StringType):
            out.append(trim_to_null(c).alias(f.name))
        else:
            out.append(c)
    return out


def clean_accidents(raw: DataFrame) -> DataFrame:
    """One clean, typed row per distinct id among valid rows.

    Copies of an id are identical rows, so removing repeated whole rows
    leaves one row per id; cleaning then runs once per id.
    """
    valid = raw.where(accident_validity(raw).isNull()).distinct()
    return valid.select(*clean_accident_columns(raw))


def accident_rejects(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with the first reason each fails."""
    return raw.select("id", accident_validity(raw).alias("reason"), *[c for c in raw.columns if c != "id"]).where(
        F.col("reason").isNotNull()
    )


def accident_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw accident rows set aside by the ingest rules, with the first reason each fails."""
    return accident_rejects(read_accidents(spark, tables_dir))


def accident_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean accident table: one row per valid id, times parsed, NaN as null, text trimmed."""
    return clean_accidents(read_accidents(spark, tables_dir))


def hotspots(accidents: DataFrame, per_degree: int = 10) -> DataFrame:
    """``(lat_cell, lng_cell, accidents, mean_severity, z)`` for each cell with accidents.

    ``z`` is the Getis-Ord Gi* statistic of a cell and its eight neighbours
    over all returned cells; it is null where it has no spread to compare with.
    Accidents without a position are left out.
    """
    cell = lambda c: F.floor(F.col(c) * per_degree).cast("int")
    located = accidents.where("start_lat is not null and start_lng is not null")
    cells = materialize(
        located.groupBy(cell("start_lat").alias("lat_cell"), cell("start_lng").alias("lng_cell"))
        .agg(F.count("*").alias("accidents"), F.avg("severity").alias("mean_severity"))
    )
    n, mean, spread = cells.agg(F.count("*"), F.avg("accidents"), F.stddev_pop("accidents")).first()
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = (
        cells.select("lat_cell", "lng_cell", "accidents", F.explode(steps).alias("step"))
        .groupBy((F.col("lat_cell") + F.col("step.i")).alias("lat_cell"), (F.col("lng_cell") + F.col("step.j")).alias("lng_cell"))
        .agg(F.sum("accidents").alias("x"), F.count("*").alias("k"))
    )
    k = F.col("k").cast("double")
    z = (F.col("x") - F.lit(mean) * k) / (F.lit(spread) * F.sqrt((n * k - k * k) / max(n - 1, 1)))
    comparable = (F.col("k") < n) & (F.lit(spread) > 0)
    return cells.join(around, ["lat_cell", "lng_cell"]).select(
        "lat_cell", "lng_cell", "accidents", "mean_severity", F.when(comparable, z).alias("z")
    )


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of a tenth of a degree where accidents cluster more than chance would explain."""
    return hotspots(accident_ingest(spark, tables_dir))


def write_clean_accidents(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the clean table partitioned by start year.

    With ``mode="overwrite"`` a rerun replaces the table wholesale, so the
    same input always leaves the same table; by default an existing table is
    an error rather than being removed.
    """
    clean.withColumn("start_year", F.year("start_time")).write.mode(mode).partitionBy("start_year").parquet(path)


# ---------------------------------------------------------------- severity training table


SEVERITY_INPUTS = [
    "airport_code", "distance_mi", "zipcode", "wind_direction", "weather_condition",
    "side", "severity", *WEATHER_MEASURES, *KEPT_ROAD_FLAGS, *TWILIGHT_COLUMNS,
]


def severity_rows(accidents: DataFrame, means: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accidents with all features of the severity table but a code for ``side``, and the columns ``keep``.

    ``accidents`` has the timestamp ``ts``; ``means`` is the fill table of the
    weather measures.  Rows with a null or NaN in a kept column, or without a
    postal code number, are dropped.
    """
    # Only these can be missing.  A check of a derived column would derive it a second time.
    present = ["ts", "distance_mi", "zipcode", "side", "severity", *KEPT_ROAD_FLAGS, *TWILIGHT_COLUMNS]
    df = drop_null_rows(accidents.select(*keep, "ts", *SEVERITY_INPUTS), present).withColumns(calendar_columns("ts"))
    df = drop_null_rows(fill_from_means(df, means, IMPUTATION_KEYS, WEATHER_MEASURES), WEATHER_MEASURES)
    df = df.withColumns(
        {
            **{k: v for k, v in wind_columns().items() if k != "wind"},
            **weather_columns(),
            **{c: bool_to_double(c) for c in KEPT_ROAD_FLAGS},
        }
    ).select(*keep, *SEVERITY_FEATURES, "severity")
    df = df.withColumn("zipcode", leading_int("zipcode")).where(F.col("zipcode").isNotNull())
    return df.withColumns({**twilight_columns(), "severity": severity_class("severity")})


def severity_columns() -> list[Column]:
    """The 36 features and the class text, typed, in the order of the severity table."""
    whole = {"zipcode", "side", *TWILIGHT_COLUMNS}
    numeric = set(KEPT_ROAD_FLAGS)
    kinds = lambda c: F.col(c).cast("int") if c in whole else F.col(c).cast("double") if c in numeric else F.col(c)
    return [*[kinds(c).alias(c) for c in SEVERITY_FEATURES], F.col("severity")]


def severity_training_table(raw: DataFrame) -> DataFrame:
    """Numeric severity training table: 36 features, then the class text.

    Steps: calendar parts, the airport-and-month fill of the weather measures,
    wind and weather flags, road flags as doubles; drop rows with a null or NaN
    in a kept column; postal code to integer (dropping rows without one); side
    as frequency rank over the surviving rows; night flags; severity class.

    An unparseable start time in any row, dropped or not, raises an error here.
    The raw rows are read twice: for the weather means, along with the bad start
    times, and for the surviving rows, which are written down to rank their sides.
    """
    rows = raw.select("start_time", *SEVERITY_INPUTS).withColumn("ts", parse_wallclock("start_time"))
    groups = rows.withColumn("Month", F.month("ts")).groupBy(*IMPUTATION_KEYS).agg(
        F.count_if(F.isnull("ts")).alias("bad"),
        *[F.avg(nan_to_null(m)).alias(f"_fill_{m}") for m in WEATHER_MEASURES],
    )
    groups = materialize(groups)
    if groups.agg(F.sum("bad")).first()[0]:
        bad = rows.where("ts is null").agg(F.min(F.coalesce("start_time", F.lit("null")))).first()[0]
        raise ValueError(f"unparseable start_time: {bad}")
    means = groups.drop("bad").where(" and ".join(f"{key} is not null" for key in IMPUTATION_KEYS))
    surviving = materialize(severity_rows(rows, means))
    return frequency_rank_encode(surviving, "side").select(*severity_columns())


def accident_severity_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric severity training table built from the raw accident table."""
    return severity_training_table(read_accidents(spark, tables_dir))
