"""Saved classifier run reports: text bodies of ``Name = value`` lines.

Each report is parsed inside its own row with array functions, so parsing
needs no shuffle however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table

# Output-folder prefix of each kind of run, and the job name it stands for.
JOB_PREFIXES = {
    "results/dt_": "decision_tree",
    "results/lr_": "logistic_regression",
    "results/rf_": "random_forest",
}

# Report line names and the (split, metric) they give in the long metrics table.
METRIC_LINES = {
    "Test Accuracy": ("test", "accuracy"),
    "Test Error": ("test", "error"),
    "Test Recall": ("test", "weighted_recall"),
    "Test Precision": ("test", "weighted_precision"),
    "Train Accuracy": ("train", "accuracy"),
    "Train Error": ("train", "error"),
    "Train Precision": ("train", "weighted_precision"),
    "Recall": ("train", "weighted_recall"),
    "Area Under ROC": ("train", "auc"),
    "Intercept": ("all", "intercept"),
    "Time taken(ms)": ("all", "elapsed_ms"),
}
SEED_LINE = "Seed used"
COEFFICIENTS_LINE = "Coefficients"

# Text of a JVM-printed double, E notation allowed.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# "(size,[i0,i1,...],[v0,v1,...])"
SPARSE_VECTOR_PATTERN = r"^\(([0-9]+),\[([^\]]*)\],\[([^\]]*)\]\)$"


def read_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``run_reports`` table: report_id, path, written_at, body."""
    return read_table(spark, tables_dir, "run_reports")


def job_of_path(path: Column | str) -> Column:
    """Job name from the report's output folder; null for an unknown prefix."""
    p = F.col(path) if isinstance(path, str) else path
    out = None
    for prefix, job in JOB_PREFIXES.items():
        cond = p.startswith(prefix)
        out = F.when(cond, F.lit(job)) if out is None else out.when(cond, F.lit(job))
    return out


def parse_double(text: Column) -> Column:
    """Text to double, or null when it is not a number as a JVM prints one."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def report_lines(body: Column | str) -> Column:
    """Array of ``struct(name, value)``, one per ``Name = value`` / ``Name: value`` line.

    Lines are split at LF with a trailing CR dropped; name and value are
    trimmed.  Lines without a separator get a null name.
    """
    b = F.col(body) if isinstance(body, str) else body
    raw = F.split(b, "\n", -1)

    def entry(line: Column) -> Column:
        text = F.regexp_replace(line, "\r$", "")
        has_sep = text.rlike("[=:]")
        name = F.trim(F.regexp_extract(text, r"^([^=:]*)[=:]", 1))
        value = F.trim(F.regexp_extract(text, r"^[^=:]*[=:](.*)$", 1))
        return F.struct(F.when(has_sep, name).alias("name"), value.alias("value"))

    return F.transform(raw, entry)


def first_value(lines: Column, name: str) -> Column:
    """Text of the first line called ``name``, or null when there is none."""
    hits = F.filter(lines, lambda e: e["name"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["value"]


def with_report_fields(reports: DataFrame) -> DataFrame:
    """Add job, seed, one double column per metric line and the coefficient parts.

    ``seed`` is null when the seed line is absent or not an integer; a metric
    column is null when its line is absent or unparseable.  ``coef_size``,
    ``coef_indices`` and ``coef_values`` are null unless a well-formed
    coefficient line is present with lists of equal length.
    """
    lines = report_lines("body")
    df = reports.withColumn("_lines", lines)
    seed_text = first_value(F.col("_lines"), SEED_LINE)
    cols = {
        "job": job_of_path("path"),
        "seed": F.when(seed_text.rlike(INTEGER_PATTERN), seed_text.try_cast("bigint")),
    }
    for name in METRIC_LINES:
        cols[f"m:{name}"] = parse_double(first_value(F.col("_lines"), name))
    coef_text = first_value(F.col("_lines"), COEFFICIENTS_LINE)
    cols["_coef_text"] = coef_text
    df = df.withColumns(cols)

    m = F.regexp_extract
    size_txt = m("_coef_text", SPARSE_VECTOR_PATTERN, 1)
    idx_txt = m("_coef_text", SPARSE_VECTOR_PATTERN, 2)
    val_txt = m("_coef_text", SPARSE_VECTOR_PATTERN, 3)
    well_formed = F.col("_coef_text").rlike(SPARSE_VECTOR_PATTERN)
    idx_parts = F.when(idx_txt == "", F.array().cast("array<string>")).otherwise(
        F.split(idx_txt, ",", -1)
    )
    val_parts = F.when(val_txt == "", F.array().cast("array<string>")).otherwise(
        F.split(val_txt, ",", -1)
    )
    df = df.withColumns(
        {
            "_idx": F.transform(
                idx_parts,
                lambda s: F.when(F.trim(s).rlike(INTEGER_PATTERN), F.trim(s).try_cast("int")),
            ),
            "_val": F.transform(val_parts, lambda s: parse_double(F.trim(s))),
        }
    )
    ok = (
        well_formed
        & (F.size("_idx") == F.size("_val"))
        & F.forall("_idx", lambda x: x.isNotNull())
        & F.forall("_val", lambda x: x.isNotNull())
    )
    return df.withColumns(
        {
            "coef_size": F.when(ok, size_txt.try_cast("int")),
            "coef_indices": F.when(ok, F.col("_idx")),
            "coef_values": F.when(ok, F.col("_val")),
        }
    ).drop("_lines", "_coef_text", "_idx", "_val")


def parse_run_reports(reports: DataFrame) -> DataFrame:
    """Long metrics table ``(report_id, job, seed, split, metric, value)``.

    One row per report and recognised metric line whose value parses; a
    repeated line name counts once, at its first occurrence.
    """
    fields = with_report_fields(reports)
    entries = F.array(
        *[
            F.struct(
                F.lit(split).alias("split"),
                F.lit(metric).alias("metric"),
                F.col(f"`m:{name}`").alias("value"),
            )
            for name, (split, metric) in METRIC_LINES.items()
        ]
    )
    return (
        fields.select("report_id", "job", "seed", F.inline(entries))
        .where(F.col("value").isNotNull())
        .select("report_id", "job", "seed", "split", "metric", "value")
    )


def write_run_report(spark: SparkSession, lines: list[str], folder: str, mode: str = "errorifexists") -> None:
    """Write one run report: a single text file of ``Name = value`` / ``Name: value`` lines.

    An existing report folder is an error unless ``mode="overwrite"`` is asked for.
    """
    body = spark.createDataFrame([("\n".join(lines),)], "value string")
    body.coalesce(1).write.mode(mode).text(folder)


def append_metrics(
    spark: SparkSession, job: str, seed: int, values: dict[tuple[str, str], float | None], elapsed_ms: float, folder: str
) -> None:
    """Append a run to the long metrics table ``(job, seed, split, metric, value)``.

    ``values`` maps (split, metric) to a value.  Every job names its metrics
    alike and adds its run time as (all, elapsed_ms), so jobs can be compared.
    """
    named = values | {("all", "elapsed_ms"): elapsed_ms}
    rows = [(job, seed, split, metric, None if v is None else float(v)) for (split, metric), v in named.items()]
    frame = spark.createDataFrame(rows, "job string, seed long, split string, metric string, value double")
    append_metric_rows(frame.coalesce(1), folder)


def append_metric_rows(rows: DataFrame, folder: str) -> None:
    """Append ready rows to the long metrics table."""
    rows.select("job", "seed", "split", "metric", "value").write.mode("append").parquet(folder)
