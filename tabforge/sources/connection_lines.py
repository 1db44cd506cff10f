"""Labelled connection records delivered as comma-separated text lines.

A valid line has 42 comma-separated fields: 41 decimal numbers and a
non-empty class name.  Validity is decided by one regular expression over the
whole line, so the common path is a single JVM-side match and an array cast;
the per-field check that names the first bad field runs only for rejected
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.labels import binary_label
from tabforge.presets import CONNECTION_FEATURES, NORMAL_CLASS
from tabforge.session import join_lookup
from tabforge.sources.tables import read_table

# A decimal number: optional sign, digits, optional point and fraction, optional exponent.
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


# The same numbers, never tried again with fewer digits: a line is matched in one go.
_FIELD_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+,"


def _valid_line_pattern(n_features: int) -> str:
    return rf"^(?:{_FIELD_PATTERN}){{{n_features}}}[^,]++\z"


def valid_line(n_features: int = CONNECTION_FEATURES, line: str = "line"):
    """True when the text line parses: ``n_features`` decimal numbers and a non-empty class."""
    return F.col(line).rlike(_valid_line_pattern(n_features))


def read_connection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``connection_lines`` table: line_no, source_file, line."""
    return read_table(spark, tables_dir, "connection_lines")


def number_lines(df: DataFrame, out: str = "line_no") -> DataFrame:
    """Add consecutive numbers from 0 over the lines of text files, without Python.

    ``df`` holds ``source_file`` and ``block_start``, where the read split of a
    line begins in its file.  Lines are numbered by file name and place in the
    file: a small table with one row per split counts the lines before it, and
    the lines of a split are numbered together.  The numbers do not depend on how
    the files are split or dealt to tasks.
    """
    block = ["source_file", "block_start"]
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*block).agg(F.count("*").alias("_n"))
    offsets = sizes.select(*block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # Ids only order the lines within a split, where a task reads them one after another.
    place = F.row_number().over(Window.partitionBy(*block).orderBy("_id")) - 1
    numbered = df.withColumn("_id", F.monotonically_increasing_id()).withColumn("_place", place)
    numbered = join_lookup(numbered, offsets, on=block, how="inner")
    return numbered.withColumn(out, F.col("_before") + F.col("_place")).drop("_id", "_place", "_before")


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text files as ``(line_no, source_file, line)`` rows, one per line.

    Lines are numbered consecutively over the files in order of their names.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    return number_lines(text).select("line_no", "source_file", "line")


def labeled_text_scan(
    spark: SparkSession,
    path: str,
    n_features: int = CONNECTION_FEATURES,
    on_error: str = "fail",
    negative: str = NORMAL_CLASS,
) -> DataFrame:
    """Parse labelled text files into ``(line_no, features, cls, label)``.

    With ``on_error="fail"`` the scan raises as soon as any line fails to
    parse (wrong width, bad number or empty class); with ``"drop"`` such lines
    are left out (``connection_line_errors`` lists them).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    lines = read_labeled_text(spark, path)
    valid = F.col("line").rlike(_valid_line_pattern(n_features))
    if on_error == "fail":
        lines = lines.withColumn(
            "line",
            F.when(valid, F.col("line")).otherwise(
                F.raise_error(F.concat(F.lit("malformed labelled line: "), F.col("line")))
            ),
        )
    return parse_connection_lines(lines, n_features=n_features, negative=negative)


def _fields(line: str = "line"):
    return F.split(F.col(line), ",", -1)


def parse_connection_lines(
    lines: DataFrame,
    n_features: int = CONNECTION_FEATURES,
    negative: str = NORMAL_CLASS,
    line: str = "line",
    keep: tuple[str, ...] = ("line_no",),
) -> DataFrame:
    """Valid lines as ``(*keep, features array<double>, cls, label)``.

    ``cls`` is the last field exactly as written; ``label`` is 0.0 when it
    equals ``negative`` exactly, else 1.0.  Lines with identical text stay
    separate rows.  Invalid lines are left out (see ``connection_line_errors``).
    """
    parts = _fields(line)
    valid = lines.where(F.col(line).rlike(_valid_line_pattern(n_features)))
    return valid.select(
        *[F.col(k) for k in keep],
        F.slice(parts, 1, n_features).cast("array<double>").alias("features"),
        F.element_at(parts, n_features + 1).alias("cls"),
    ).withColumn("label", binary_label("cls", negative))


def connection_line_errors(
    lines: DataFrame,
    n_features: int = CONNECTION_FEATURES,
    line: str = "line",
    keep: tuple[str, ...] = ("line_no", "source_file"),
) -> DataFrame:
    """Rejected lines with the first reason that applies.

    Reasons, in order: ``empty_line``, ``wrong_width`` (field count differs
    from ``n_features + 1``), ``bad_number`` (``bad_field`` is the 1-based
    position of the first field that is not a decimal number) and
    ``empty_class``.  Together with ``parse_connection_lines`` every line is
    accounted for exactly once.
    """
    parts = _fields(line)
    rejected = lines.where(~F.col(line).rlike(_valid_line_pattern(n_features)))
    with_parts = rejected.select(*[F.col(k) for k in keep], F.col(line), parts.alias("_parts"))
    number_ok = F.transform(
        F.slice(F.col("_parts"), 1, n_features), lambda x: x.rlike(f"^{NUMBER_PATTERN}\\z")
    )
    first_bad = F.array_position(number_ok, False).cast("int")
    width = F.size(F.col("_parts")).cast("int")
    reason = (
        F.when(F.col(line) == "", F.lit("empty_line"))
        .when(width != n_features + 1, F.lit("wrong_width"))
        .when(first_bad > 0, F.lit("bad_number"))
        .otherwise(F.lit("empty_class"))
    )
    return with_parts.select(
        *[F.col(k) for k in keep],
        reason.alias("reason"),
        width.alias("fields"),
        F.when(reason == "bad_number", first_bad).alias("bad_field"),
    )
