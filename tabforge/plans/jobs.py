"""Whole classifier jobs: decision tree and logistic regression on connection lines,
random forest on the prepared accident table, and their repeated hold-out runs.

Each job parses its input once into a persisted example table, fits with
``pyspark.ml`` (distributed split statistics and gradients), scores every row
with the fitted model on the executors and reduces predictions to metrics
with one aggregation per table.  Results are DataFrames; the long metrics
table ``(job, seed, split, metric, value)`` is the common output shape.
"""

from __future__ import annotations

import functools
import threading
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tabforge.functions.labels import class_code
from tabforge.operators.curves import (
    area_under_roc,
    best_threshold,
    binned_roc,
    class_totals,
    cumulative_score_counts,
    f_measure_curve,
    roc_curve,
    trapezoid_area,
)
from tabforge.operators.features import (
    fit_category_index,
    fit_label_index,
    fit_pca,
    fit_scaler,
    unit_sign,
    with_vector,
)
from tabforge.operators.metrics import accuracy_by, class_metrics, confusion_counts, split_metrics
from tabforge.operators.models import (
    decision_tree,
    export_tree_nodes,
    logistic_regression,
    probability_of,
    random_forest,
)
from tabforge.operators.split import keyed_split
from tabforge.operators.summary import summarize_runs
from tabforge.plans.accidents import severity_training_table
from tabforge.presets import (
    DEFAULT_SEED,
    FOREST_MAX_CATEGORIES,
    REPEAT_SEEDS,
    SEVERITY_FEATURES,
    TRAIN_SHARE,
    TREE_MAX_CATEGORIES,
)
from tabforge.plans.memo import follows_table
from tabforge.session import materialize, scratch_path
from tabforge.sources.accidents import read_accidents
from tabforge.sources.connection_lines import parse_connection_lines, read_connection_lines
from tabforge.sources.csv import read_labeled_csv, write_headerless_csv

TREE_JOB = "decision_tree"
LOGISTIC_JOB = "logistic_regression"
FOREST_JOB = "random_forest"

def long_metrics(wide: DataFrame, job: str, seed: int, metrics: Sequence[str]) -> DataFrame:
    """Per-split wide metrics to ``(job, seed, split, metric, value)`` rows."""
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return wide.select(
        F.lit(job).alias("job"), F.lit(seed).cast("bigint").alias("seed"), "split", F.inline(entries)
    )


# ---------------------------------------------------------------- connection examples


def connection_examples(lines: DataFrame) -> DataFrame:
    """Valid lines with a feature vector, persisted for the several passes of a fit.

    The number of tasks follows the input's own splits, so results and plans do
    not depend on the cores of the cluster.
    """
    examples = with_vector(parse_connection_lines(lines.select("line_no", "line")), "features", "vector")
    return examples.persist(StorageLevel.MEMORY_AND_DISK)


@follows_table("connection_lines", kept=8)
def _cached_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connection_examples(read_connection_lines(spark, tables_dir))


def load_connection_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed connection examples of ``tables_dir``; parsed once per session and reused."""
    return _cached_examples(spark, tables_dir)


# ---------------------------------------------------------------- decision tree


@dataclass
class TreeRun:
    """A fitted tree job: model, label order and every valid line scored."""

    seed: int
    model: object
    labels: list[str]
    scored: DataFrame
    categorical_index: object = field(repr=False, default=None)


@functools.lru_cache(maxsize=4)
def _tree_indexers(examples: DataFrame, max_categories: int):
    label_index = fit_label_index(examples, "label", "indexed_label")
    category_index = fit_category_index(examples, "vector", "indexed_vector", max_categories)
    return label_index, category_index


def fit_tree_job(
    examples: DataFrame,
    seed: int = DEFAULT_SEED,
    max_categories: int = TREE_MAX_CATEGORIES,
    train_share: float = TRAIN_SHARE,
    max_depth: int = 5,
    fit_on: str = "all",
) -> TreeRun:
    """Fit the tree for ``normal`` against all other classes and score every line.

    With ``fit_on="all"`` the label and category indexers see all valid
    lines, as the job always did; ``fit_on="train"`` fits them on the training
    split only, so no test value shapes the features, and values unseen there
    get an extra index.  The tree sees the training split only.  ``maxBins``
    grows beyond 32 only when a categorical slot has more values.
    """
    split = keyed_split(examples, "line_no", seed, train_share)
    if fit_on == "all":
        label_index, category_index = _tree_indexers(examples, max_categories)
    elif fit_on == "train":
        train_rows = split.where(F.col("split") == "train")
        label_index = fit_label_index(train_rows, "label", "indexed_label", handle_invalid="keep")
        category_index = fit_category_index(
            train_rows, "vector", "indexed_vector", max_categories, handle_invalid="keep"
        )
    else:
        raise ValueError("fit_on must be 'all' or 'train'")
    indexed = category_index.transform(label_index.transform(split))
    widest = max([len(v) for v in category_index.categoryMaps.values()] or [0])
    tree = decision_tree("indexed_vector", "indexed_label", seed, max_depth=max_depth, max_bins=max(32, widest))
    model = tree.fit(indexed.where(F.col("split") == "train"))
    labels = list(label_index.labels)
    positive = labels.index("1.0") if "1.0" in labels else None
    scored = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(
        model.transform(indexed)
    )
    scored = scored.withColumn("probability_1", probability_of("probability", positive))
    return TreeRun(seed=seed, model=model, labels=labels, scored=scored, categorical_index=category_index)


def tree_split_metrics(run: TreeRun) -> DataFrame:
    """``(job, seed, split, n_rows, accuracy, error)`` of a tree run."""
    conf = confusion_counts(run.scored, "indexed_label", "prediction")
    return accuracy_by(conf).select(
        F.lit(TREE_JOB).alias("job"),
        F.lit(run.seed).cast("bigint").alias("seed"),
        "split",
        "n_rows",
        "accuracy",
        "error",
    )


@follows_table("connection_lines", kept=16)
def fitted_tree(spark: SparkSession, tables_dir: str, seed: int) -> TreeRun:
    """The tree job's fit on ``tables_dir``, kept until the table changes."""
    return fit_tree_job(load_connection_examples(spark, tables_dir), seed)


def connection_tree_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Decision-tree job on the connection lines: accuracy and error per split."""
    return tree_split_metrics(fitted_tree(spark, tables_dir, seed))


def decision_tree_predictions(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every valid line scored by the tree job's model, predictions decoded to label text."""
    run = fitted_tree(spark, tables_dir, seed)
    return run.scored.select(
        "line_no",
        "split",
        "label",
        "indexed_label",
        "prediction",
        "predicted_label",
        F.col("probability_1").alias("probability"),
    )


def tree_confusion_matrix(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """True label against decoded predicted label, per split."""
    run = fitted_tree(spark, tables_dir, seed)
    predicted = F.col("predicted_label").cast("double")
    return run.scored.groupBy("split", "label", predicted.alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def decision_tree_model_structure(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The tree job's fitted nodes: split slot, threshold or left categories, predictions.

    ``predicted_label`` decodes each node's prediction back to the label text.
    """
    run = fitted_tree(spark, tables_dir, seed)
    nodes = export_tree_nodes(spark, run.model, "tree-model")
    labels = F.array(*[F.lit(x) for x in run.labels])
    return nodes.select(
        F.col("id").alias("node"),
        F.when(F.col("leftChild") >= 0, F.col("split.featureIndex")).alias("slot"),
        F.when(
            (F.col("leftChild") >= 0) & (F.col("split.numCategories") < 0),
            F.get(F.col("split.leftCategoriesOrThreshold"), 0),
        ).alias("threshold"),
        F.when(
            (F.col("leftChild") >= 0) & (F.col("split.numCategories") >= 0),
            F.col("split.leftCategoriesOrThreshold"),
        ).alias("left_categories"),
        (F.col("leftChild") < 0).alias("leaf"),
        F.col("leftChild").alias("left_child"),
        F.col("rightChild").alias("right_child"),
        F.col("prediction"),
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_label"),
        F.col("impurity"),
        F.col("gain"),
        F.col("rawCount").alias("rows"),
    ).orderBy("node")


def tree_feature_importances(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Importance of each of the 41 connection slots in the tree job's model; they sum to 1."""
    run = fitted_tree(spark, tables_dir, seed)
    values = run.model.featureImportances.toArray()
    return spark.createDataFrame(
        [(i, f"f{i}", float(v)) for i, v in enumerate(values)], "slot int, feature string, importance double"
    )


# ---------------------------------------------------------------- logistic regression


@dataclass
class LogisticRun:
    """A fitted logistic job with its training curve counts and tuned cut-off."""

    seed: int
    model: object
    scored: DataFrame
    train_counts: DataFrame
    positives: int
    negatives: int
    auc: float | None
    threshold: float | None
    threshold_f: float | None


def fit_logistic_job(
    examples: DataFrame, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE
) -> LogisticRun:
    """Fit elastic-net logistic regression on the training split and tune the cut-off on training F1."""
    split = keyed_split(examples, "line_no", seed, train_share)
    model = logistic_regression("vector", "label").fit(split.where(F.col("split") == "train"))
    scored = model.transform(split).withColumn("probability_1", probability_of("probability", 1))
    train_scores = scored.where(F.col("split") == "train").select(
        F.col("probability_1").alias("score"), "label"
    )
    cum = cumulative_score_counts(train_scores)
    positives, negatives = class_totals(cum)
    auc = area_under_roc(cum, positives, negatives)
    best = best_threshold(f_measure_curve(cum, positives)).first()
    return LogisticRun(
        seed=seed,
        model=model,
        scored=scored,
        train_counts=cum,
        positives=positives,
        negatives=negatives,
        auc=auc,
        threshold=None if best is None else float(best["threshold"]),
        threshold_f=None if best is None else float(best["f_measure"]),
    )


def _tuned_prediction(run: LogisticRun):
    if run.threshold is None:
        return F.lit(None).cast("double")
    return (F.col("probability_1") >= F.lit(run.threshold)).cast("double")


def logistic_metrics(run: LogisticRun) -> DataFrame:
    """``(job, seed, metric, value)``: AUC, accuracies, threshold, intercept, sparsity, row counts.

    Training rows are not scored again: their counts by score say how many lie on the right side of 0.5.
    """
    tuned = _tuned_prediction(run)
    counts = run.scored.where(F.col("split") == "test").agg(
        F.avg((tuned == F.col("label")).cast("double")).alias("test_accuracy"),
        F.count("*").cast("double").alias("test_rows"),
    )
    right = F.sum(F.when(F.col("threshold") >= 0.5, F.col("pos")).otherwise(F.col("neg")))
    train_rows = run.positives + run.negatives
    coefficients = run.model.coefficients.toArray()
    fixed = {
        "train_accuracy": run.train_counts.agg(right).first()[0] / train_rows if train_rows else None,
        "train_rows": float(train_rows),
        "train_auc": run.auc,
        "best_threshold": run.threshold,
        "intercept": float(run.model.intercept),
        "nonzero_coefficients": float(sum(1 for v in coefficients if v != 0.0)),
    }
    names = ["train_auc", "train_accuracy", "test_accuracy", "best_threshold", "intercept",
             "nonzero_coefficients", "train_rows", "test_rows"]
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("metric"),
                (F.lit(fixed[n]).cast("double") if n in fixed else F.col(n)).alias("value"),
            )
            for n in names
        ]
    )
    return counts.select(
        F.lit(LOGISTIC_JOB).alias("job"), F.lit(run.seed).cast("bigint").alias("seed"), F.inline(entries)
    )


@follows_table("connection_lines", kept=16)
def logistic_run(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> LogisticRun:
    """The logistic job fitted on ``tables_dir``; fitted once per session, seed and folder."""
    return fit_logistic_job(load_connection_examples(spark, tables_dir), seed)


def connection_logistic_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Logistic job on the connection lines: AUC, accuracies, tuned cut-off and coefficients summary."""
    return logistic_metrics(logistic_run(spark, tables_dir, seed))


def logistic_scores(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every valid line's probability, classified at 0.5 and at the tuned cut-off."""
    run = logistic_run(spark, tables_dir, seed)
    return run.scored.select(
        "line_no",
        "split",
        "label",
        F.col("probability_1").alias("probability"),
        (F.col("probability_1") >= 0.5).cast("double").alias("prediction_default"),
        _tuned_prediction(run).alias("prediction_tuned"),
    )


def logistic_coefficients(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Intercept and the 41 coefficients on the original feature scale, one row per term."""
    run = logistic_run(spark, tables_dir, seed)
    terms = [("intercept", float(run.model.intercept))] + [
        (f"f{i}", float(v)) for i, v in enumerate(run.model.coefficients.toArray())
    ]
    rows = [(t, v, v != 0.0) for t, v in terms]
    return spark.createDataFrame(rows, "term string, value double, nonzero boolean")


def logistic_objective_history(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Penalised training loss at each iteration, from 0 for the starting point."""
    run = logistic_run(spark, tables_dir, seed)
    history = list(run.model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def logistic_roc_curve(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact training ROC curve, one point per distinct score plus both end points."""
    run = logistic_run(spark, tables_dir, seed)
    return roc_curve(run.train_counts, run.positives, run.negatives)


def logistic_f_measure_curve(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training precision, recall and F1 at every distinct score used as cut-off."""
    run = logistic_run(spark, tables_dir, seed)
    return f_measure_curve(run.train_counts, run.positives)


def logistic_best_threshold(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The cut-off with the largest training F1 (highest cut-off among ties)."""
    run = logistic_run(spark, tables_dir, seed)
    return best_threshold(f_measure_curve(run.train_counts, run.positives))


def logistic_binned_roc_auc(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, bins: int = 1000
) -> DataFrame:
    """Training ROC down-sampled to at most ``bins`` points, and the area under it."""
    run = logistic_run(spark, tables_dir, seed)
    points = binned_roc(run.train_counts, run.positives, run.negatives, bins)
    return trapezoid_area(points)


# ---------------------------------------------------------------- random forest


FOREST_MODES = ("indexed", "scaled", "pca", "scaled_pca")


def write_severity_csv(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Write the severity training table as headerless CSV, class last."""
    write_headerless_csv(severity_training_table(raw), path)


def read_severity_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless severity CSV back as ``(features, cls)``; malformed lines fail the read."""
    return read_labeled_csv(spark, path, SEVERITY_FEATURES, class_name="cls")


class ForestInput:
    """Prepared forest examples with the label index, and feature columns fitted on demand.

    As in the hand-over job, every transform is fitted on all rows.  Only the
    transforms a requested feature mode reads are fitted, each once; the
    example table is persisted so every seed and mode reuses it.  It holds each
    row's features once, as a vector, and a hash of the row that its split follows.
    """

    def __init__(self, prepared: DataFrame):
        coded = with_vector(prepared, "features", "vector").select(
            F.xxhash64("features", "cls").alias("row_hash"), "vector", class_code("cls").alias("class_code")
        )
        self._coded = coded = coded.persist(StorageLevel.MEMORY_AND_DISK)
        label_index = fit_label_index(coded, "class_code", "indexed_label")
        self.labels = list(label_index.labels)
        self.base = label_index.transform(coded)
        self._models: dict[str, object] = {}
        self._examples: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def release(self) -> None:
        """Give the cached examples back."""
        for held in (self._coded, *self._examples.values()):
            held.unpersist()

    def examples(self, mode: str) -> DataFrame:
        """``(row_hash, indexed_label, <mode>)`` of every row, persisted: a fit reads it several times, and so do further seeds."""
        features = self.with_features(self.base, mode).select("row_hash", "indexed_label", mode)
        with self._lock:
            if mode not in self._examples:
                self._examples[mode] = features.persist(StorageLevel.MEMORY_AND_DISK)
            return self._examples[mode]

    def _model(self, mode: str):
        with self._lock:
            if mode not in self._models:
                if mode == "indexed":
                    self._models[mode] = fit_category_index(self.base, "vector", "indexed", FOREST_MAX_CATEGORIES)
                elif mode == "scaled":
                    self._models[mode] = fit_scaler(self.base, "vector", "scaled")
                elif mode == "pca":
                    self._models[mode] = fit_pca(self.base, "vector", "pca", k=1)
                else:
                    scaler = self._models.get("scaled") or fit_scaler(self.base, "vector", "scaled")
                    self._models["scaled"] = scaler
                    self._models[mode] = fit_pca(scaler.transform(self.base), "scaled", "scaled_pca", k=1)
            return self._models[mode]

    def with_features(self, df: DataFrame, mode: str) -> DataFrame:
        """``df`` (rows of the base table) with the feature column of ``mode`` added."""
        if mode not in FOREST_MODES:
            raise ValueError(f"unknown features mode {mode!r}; expected one of {FOREST_MODES}")
        if mode == "scaled_pca":
            df = self._model("scaled").transform(df)
        return self._model(mode).transform(df)


def forest_input(prepared: DataFrame) -> ForestInput:
    """Forest examples from prepared ``(features, cls)`` rows."""
    return ForestInput(prepared)


def prepared_severity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the raw accidents, hand them over as headerless CSV and read them back."""
    path = scratch_path(spark, "severity-csv")
    write_severity_csv(spark, read_accidents(spark, tables_dir), path)
    return read_severity_csv(spark, path)


@follows_table("accidents", kept=4)
def _cached_forest_input(spark: SparkSession, tables_dir: str) -> ForestInput:
    return forest_input(prepared_severity_table(spark, tables_dir))


def load_forest_input(spark: SparkSession, tables_dir: str) -> ForestInput:
    """Forest examples of ``tables_dir``; prepared once per session and reused."""
    return _cached_forest_input(spark, tables_dir)


@dataclass
class ForestRun:
    seed: int
    mode: str
    model: object
    scored: DataFrame


def fit_forest_job(data: ForestInput, seed: int = DEFAULT_SEED, mode: str = "indexed",
                   train_share: float = TRAIN_SHARE, fit_on: str = "all") -> ForestRun:
    """Fit the severity forest on the training split of one feature mode and score all rows.

    A row's side follows from the seed and its features and class alone, so every
    mode and every cluster sees the same assignment, and copies stay together.  With
    ``fit_on="all"`` the label index and feature transforms are those fitted
    on all rows; ``fit_on="train"`` refits them on the training rows only
    (labels or categories unseen there get an extra index).
    """
    if fit_on == "all":
        split = keyed_split(data.examples(mode), "row_hash", seed, train_share)
        label = "indexed_label"
    elif fit_on == "train":
        split, label = _fit_on_training_rows(keyed_split(data.base, "row_hash", seed, train_share), mode)
    else:
        raise ValueError("fit_on must be 'all' or 'train'")
    forest = random_forest(mode, label, seed, max_bins=32)
    model = forest.fit(split.where(F.col("split") == "train"))
    return ForestRun(seed=seed, mode=mode, model=model, scored=model.transform(split))


def _fit_on_training_rows(split: DataFrame, mode: str) -> tuple[DataFrame, str]:
    train = split.where(F.col("split") == "train")
    labels = fit_label_index(train, "class_code", "train_label", handle_invalid="keep")
    out = labels.transform(split)
    if mode == "indexed":
        model = fit_category_index(train, "vector", "indexed", FOREST_MAX_CATEGORIES, handle_invalid="keep")
    elif mode == "scaled":
        model = fit_scaler(train, "vector", "scaled")
    elif mode == "pca":
        model = fit_pca(train, "vector", "pca", k=1)
    else:
        scaler = fit_scaler(train, "vector", "scaled")
        out = scaler.transform(out)
        model = fit_pca(scaler.transform(train), "scaled", "scaled_pca", k=1)
    out = model.transform(out.drop("indexed_label").withColumnRenamed("train_label", "indexed_label"))
    return out, "indexed_label"


def forest_class_table(run: ForestRun) -> DataFrame:
    """Per split and indexed true class: support, predictions, recall, precision and split metrics."""
    return class_metrics(confusion_counts(run.scored, "indexed_label", "prediction"))


FOREST_METRICS = ["n_rows", "accuracy", "error", "weighted_recall", "weighted_precision"]


def forest_metrics(run: ForestRun) -> DataFrame:
    """``(job, seed, split, metric, value)`` of a forest run."""
    return long_metrics(split_metrics(forest_class_table(run)), FOREST_JOB, run.seed, FOREST_METRICS)


@follows_table("accidents", kept=16)
def _forest_run(spark: SparkSession, tables_dir: str, seed: int, mode: str) -> ForestRun:
    return fit_forest_job(load_forest_input(spark, tables_dir), seed, mode)


def accident_forest_job(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, mode: str = "indexed"
) -> DataFrame:
    """Random-forest job on the prepared accident table: accuracy, recall, precision per split."""
    return forest_metrics(_forest_run(spark, tables_dir, seed, mode))


def forest_class_metrics(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-class counts, recall and precision of the forest, with split-level metrics."""
    run = _forest_run(spark, tables_dir, seed, "indexed")
    return forest_class_table(run).select(
        "split", "class", "support", "predicted", "correct", "recall", "precision",
        "accuracy", "weighted_recall", "weighted_precision",
    )


def forest_confusion_matrix(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """True against predicted severity class code of the forest, per split, with row counts.

    Codes are those of the class names (Moderate 1.0, Major 2.0, anything
    else 3.0), decoded from the forest's frequency-ordered label index.
    """
    run = _forest_run(spark, tables_dir, seed, "indexed")
    codes = F.array(*[F.lit(float(x)) for x in load_forest_input(spark, tables_dir).labels])

    def decode(column: str):
        return F.element_at(codes, F.col(column).cast("int") + 1)

    return run.scored.groupBy(
        "split", decode("indexed_label").alias("label"), decode("prediction").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))


def forest_model_structure(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every node of every tree of the forest, with the importance of the node's split slot."""
    run = _forest_run(spark, tables_dir, seed, "indexed")
    nodes = export_tree_nodes(spark, run.model, "forest-model")
    importances = run.model.featureImportances.toArray()
    table = spark.createDataFrame(
        [(i, SEVERITY_FEATURES[i], float(v)) for i, v in enumerate(importances)],
        "slot int, feature string, importance double",
    )
    flat = nodes.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.when(F.col("nodeData.leftChild") >= 0, F.col("nodeData.split.featureIndex")).alias("slot"),
        F.when(
            (F.col("nodeData.leftChild") >= 0) & (F.col("nodeData.split.numCategories") < 0),
            F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0),
        ).alias("threshold"),
        F.when(
            (F.col("nodeData.leftChild") >= 0) & (F.col("nodeData.split.numCategories") >= 0),
            F.col("nodeData.split.leftCategoriesOrThreshold"),
        ).alias("left_categories"),
        (F.col("nodeData.leftChild") < 0).alias("leaf"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurity").alias("impurity"),
        F.col("nodeData.gain").alias("gain"),
    )
    return flat.join(F.broadcast(table), on="slot", how="left").select(
        "tree", "node", "slot", "feature", "importance", "threshold", "left_categories", "leaf",
        "prediction", "impurity", "gain",
    ).orderBy("tree", "node")


def forest_feature_mode_comparison(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Forest accuracy and weighted precision under each of the four feature modes."""
    parts = []
    for mode in FOREST_MODES:
        run = _forest_run(spark, tables_dir, seed, mode)
        parts.append(
            split_metrics(forest_class_table(run)).select(
                F.lit(mode).alias("mode"), "split", "n_rows", "accuracy", "weighted_precision"
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)


def accident_pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top principal component of the prepared accident features, sign-fixed, with its variance share."""
    prepared = severity_training_table(read_accidents(spark, tables_dir))
    examples = with_vector(
        prepared.select(F.array(*[F.col(c).cast("double") for c in SEVERITY_FEATURES]).alias("features")),
        "features",
        "vector",
    )
    model = fit_pca(examples, "vector", "pca", k=1)
    loadings = unit_sign([float(v) for v in model.pc.toArray()[:, 0]])
    explained = float(model.explainedVariance.toArray()[0])
    return spark.createDataFrame(
        [(i, SEVERITY_FEATURES[i], loadings[i], explained) for i in range(len(SEVERITY_FEATURES))],
        "slot int, feature string, loading double, explained double",
    )


# ---------------------------------------------------------------- repeated hold-out


REPEAT_PARALLELISM = 4


def _repeat(runs: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, runs)


def run_concurrently(spark: SparkSession, fit, seeds: Sequence, parallelism: int = REPEAT_PARALLELISM) -> list:
    """Run ``fit(seed)`` for every seed (or other setting), up to ``parallelism`` fits at once.

    Each fit is its own set of Spark jobs; submitting them from several driver
    threads lets the scheduler overlap them, as ``CrossValidator`` does with
    its ``parallelism`` setting.  Results keep the order of ``seeds``.
    """
    if parallelism <= 1 or len(seeds) <= 1:
        return [fit(seed) for seed in seeds]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(seeds))) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit), seeds))


def repeated_tree_metrics(
    examples: DataFrame, seeds: Sequence[int], parallelism: int = REPEAT_PARALLELISM
) -> DataFrame:
    """Long metrics of the tree job for every seed, on one parsed input."""
    _tree_indexers(examples, TREE_MAX_CATEGORIES)

    def one(seed: int) -> DataFrame:
        wide = tree_split_metrics(fit_tree_job(examples, seed))
        return long_metrics(wide, TREE_JOB, seed, ["n_rows", "accuracy", "error"])

    return _repeat(run_concurrently(examples.sparkSession, one, seeds, parallelism))


def repeated_holdout_tree(
    spark: SparkSession, tables_dir: str, seeds: Sequence[int] = tuple(REPEAT_SEEDS)
) -> DataFrame:
    """Tree job over several seeds: mean, deviation and range of accuracy and error per split.

    Every run's rows are kept in a materialised metrics table with their seed;
    the summary is computed from it.
    """
    metrics = materialize(repeated_tree_metrics(load_connection_examples(spark, tables_dir), seeds))
    summary = summarize_runs(metrics.where(F.col("metric").isin("accuracy", "error")), ["job", "split", "metric"])
    return summary.select("job", "split", "metric", "runs", "mean", "sd", "min", "max")


def repeated_logistic_metrics(
    examples: DataFrame, seeds: Sequence[int], parallelism: int = REPEAT_PARALLELISM
) -> DataFrame:
    """Long metrics of the logistic job for every seed, on one parsed input."""
    def one(seed: int) -> DataFrame:
        return logistic_metrics(fit_logistic_job(examples, seed))

    return _repeat(run_concurrently(examples.sparkSession, one, seeds, parallelism))


def repeated_holdout_logistic(
    spark: SparkSession, tables_dir: str, seeds: Sequence[int] = tuple(REPEAT_SEEDS)
) -> DataFrame:
    """Logistic job over several seeds: summary of each of its metrics across runs."""
    metrics = materialize(repeated_logistic_metrics(load_connection_examples(spark, tables_dir), seeds))
    return summarize_runs(metrics, ["job", "metric"]).select("job", "metric", "runs", "mean", "sd", "min", "max")


def repeated_forest_metrics(
    data: ForestInput, seeds: Sequence[int], mode: str = "indexed", parallelism: int = REPEAT_PARALLELISM
) -> DataFrame:
    """Long metrics of the forest job for every seed, on one prepared input."""
    def one(seed: int) -> DataFrame:
        return forest_metrics(fit_forest_job(data, seed, mode))

    data.with_features(data.base, mode)
    return _repeat(run_concurrently(data.base.sparkSession, one, seeds, parallelism))


def repeated_holdout_forest(
    spark: SparkSession, tables_dir: str, seeds: Sequence[int] = tuple(REPEAT_SEEDS)
) -> DataFrame:
    """Forest job over several seeds: accuracy, error, recall and precision per split."""
    metrics = materialize(repeated_forest_metrics(load_forest_input(spark, tables_dir), seeds))
    wanted = ["accuracy", "error", "weighted_recall", "weighted_precision"]
    summary = summarize_runs(metrics.where(F.col("metric").isin(*wanted)), ["job", "split", "metric"])
    return summary.select("job", "split", "metric", "runs", "mean", "sd", "min", "max")


def forest_feature_importances(
    spark: SparkSession, tables_dir: str, seeds: Sequence[int] = tuple(REPEAT_SEEDS)
) -> DataFrame:
    """Importance of each prepared feature in the accident forest, summarised over several seeds.

    One forest per seed is fitted on the same prepared input (fits run
    concurrently); each forest's importances sum to 1.  Output per feature:
    runs, mean, sample deviation, minimum and maximum importance.
    """
    data = load_forest_input(spark, tables_dir)
    data.with_features(data.base, "indexed")

    def one(seed: int) -> list[tuple]:
        model = fit_forest_job(data, seed, "indexed").model
        return [(seed, i, SEVERITY_FEATURES[i], float(v)) for i, v in enumerate(model.featureImportances.toArray())]

    rows = [r for part in run_concurrently(spark, one, seeds, REPEAT_PARALLELISM) for r in part]
    table = spark.createDataFrame(rows, "seed bigint, slot int, feature string, value double")
    return summarize_runs(table, ["slot", "feature"]).select(
        "slot", "feature", "runs", F.col("mean").alias("mean_importance"), "sd", "min", "max"
    )


def elapsed_ms(start: float) -> int:
    """Milliseconds since ``start`` (a ``time.perf_counter`` value)."""
    return int(round((time.perf_counter() - start) * 1000))


def prepared_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared accident table written as headerless CSV and read back as labelled lines."""
    path = scratch_path(spark, "severity-roundtrip")
    write_severity_csv(spark, read_accidents(spark, tables_dir), path)
    return read_severity_csv(spark, path)
