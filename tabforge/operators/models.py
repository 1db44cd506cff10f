"""Classifier fitting, scoring and model export on top of ``pyspark.ml``."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import scratch_path


def decision_tree(
    features: str, label: str, seed: int, max_depth: int = 5, max_bins: int = 32, impurity: str = "gini"
) -> DecisionTreeClassifier:
    """Decision tree estimator; defaults are Gini impurity, depth 5 and 32 bins."""
    return DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        seed=seed,
    )


def random_forest(
    features: str,
    label: str,
    seed: int,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
) -> RandomForestClassifier:
    """Random forest estimator; defaults are 20 bootstrapped Gini trees of depth 5."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        bootstrap=True,
        seed=seed,
    )


def logistic_regression(
    features: str, label: str, max_iter: int = 25, reg: float = 0.3, elastic_net: float = 0.8
) -> LogisticRegression:
    """Binary elastic-net logistic regression with intercept and internal standardisation."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )


def probability_of(prob_col: str, index: int | None) -> Column:
    """Entry ``index`` of a probability vector; 0.0 when the class has no index."""
    if index is None:
        return F.lit(0.0)
    return vector_to_array(F.col(prob_col))[index]


def export_tree_nodes(spark: SparkSession, model, name: str) -> DataFrame:
    """The model's nodes as a DataFrame, read back from the model's own saved node table.

    Saving writes one row per node (with tree id for ensembles): prediction,
    impurity, counts, gain, children and the split (slot, threshold or left
    categories).  Reading it back keeps the export a distributed table.
    """
    path = scratch_path(spark, name)
    model.write().save(path)
    return spark.read.parquet(f"{path}/data")
