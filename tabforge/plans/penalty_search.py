"""Choice of the logistic model's penalty by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import mean, stdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.curves import area_under_roc, class_totals, cumulative_score_counts
from tabforge.operators.features import with_vector
from tabforge.operators.models import logistic_regression, probability_of
from tabforge.operators.split import keyed_split, keyed_unit_interval
from tabforge.plans.jobs import run_concurrently
from tabforge.presets import DEFAULT_SEED, TRAIN_SHARE
from tabforge.session import materialize, scratch_path
from tabforge.sources.connection_lines import parse_connection_lines, read_connection_lines

REGULARISATIONS, MIXINGS, FOLDS = (0.003, 0.03, 0.3), (0.0, 0.4, 0.8), 3

SCHEMA = "regularisation double, mixing double, mean_auc double, sd_auc double, rank int, test_auc double"


def _fit(rows: DataFrame, regularisation: float, mixing: float):
    return logistic_regression("vector", "label", reg=regularisation, elastic_net=mixing).fit(rows)


def _area(model, rows: DataFrame) -> float | None:
    """Exact area under the ROC curve; None when a label is absent."""
    scored = model.transform(rows).select(probability_of("probability", 1).alias("score"), "label")
    counts = cumulative_score_counts(scored)
    area = area_under_roc(counts, *class_totals(counts))
    counts.unpersist()
    return area


def search_penalty(
    lines: DataFrame,
    seed: int = DEFAULT_SEED,
    regularisations: Sequence[float] = REGULARISATIONS,
    mixings: Sequence[float] = MIXINGS,
    folds: int = FOLDS,
    save_to: str | None = None,
) -> DataFrame:
    """One row per penalty: mean and deviation of its area under the ROC curve over the folds, its rank, and the winner's test area.

    Only training lines take part in the search.  A line's fold follows from its
    text and the seed, so equal lines never lie on both sides.  A fold is left out if it,
    or what is left without it, has lines of one label only; without any fold the
    areas are null and ties decide.  The winner is fitted again on
    all training lines and, with ``save_to``, saved there.
    """
    parsed = with_vector(parse_connection_lines(lines, keep=("line_no", "line")), "features", "vector")
    fold = F.floor(keyed_unit_interval(seed, F.concat(F.lit("fold:"), F.col("line"))) * folds).cast("int")
    rows = materialize(keyed_split(parsed, "line_no", seed, TRAIN_SHARE).select("vector", "label", "split", fold.alias("fold"))).persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    counts = {(r.fold, r.label) for r in train.select("fold", "label").distinct().collect()}
    labels_in = lambda wanted: {label for f, label in counts if wanted(f)}
    usable = [k for k in range(folds) if len(labels_in(lambda f, k=k: f == k)) == 2 == len(labels_in(lambda f, k=k: f != k))]

    pairs = list(product(regularisations, mixings))
    areas = run_concurrently(
        lines.sparkSession, lambda task: _area(_fit(train.where(F.col("fold") != task[1]), *task[0]), train.where(F.col("fold") == task[1])),
        list(product(pairs, usable)),
    )
    by_pair = {pair: areas[i * len(usable) : (i + 1) * len(usable)] for i, pair in enumerate(pairs)}
    # Summed in one order, equal areas have equal means.
    means = {pair: mean(found) if found else None for pair, found in by_pair.items()}
    ranked = sorted(pairs, key=lambda pair: (-(means[pair] or 0.0), -pair[0], -pair[1]))
    test_area = None
    if counts:
        best = _fit(train, *ranked[0])
        if save_to:
            best.save(save_to)
        test_area = _area(best, test)
    rows.unpersist()
    found = [
        (*pair, means[pair], stdev(by_pair[pair]) if len(usable) > 1 else None, rank, test_area if rank == 1 else None)
        for rank, pair in enumerate(ranked, 1)
    ]
    return lines.sparkSession.createDataFrame(found, SCHEMA)


def logistic_penalty_search(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Nine penalties of the logistic model compared by cross-validation; the best one is tested and saved."""
    return search_penalty(read_connection_lines(spark, tables_dir), seed, save_to=scratch_path(spark, "best-logistic-model"))
