"""Feature vectors and fitted feature transforms (label and category indexing, scaling, PCA).

Fitting runs as distributed aggregations inside ``pyspark.ml``; only the
fitted parameters (label lists, category maps, per-slot deviations, one
eigenvector) come back to the Spark driver, and they are bounded by the number of
features, not the number of rows.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vector") -> DataFrame:
    """Add a dense ``VectorUDT`` column built from an ``array<double>`` column, JVM-side."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def as_array(vector_col: str):
    """A vector column as ``array<double>`` for output tables."""
    return vector_to_array(F.col(vector_col))


def fit_label_index(df: DataFrame, label: str, out: str, handle_invalid: str = "error"):
    """Index labels by falling frequency, ties by their text form (``StringIndexer``).

    ``handle_invalid="keep"`` gives labels unseen at fit time an extra index.
    """
    return StringIndexer(
        inputCol=label, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    ).fit(df)


def fit_category_index(
    df: DataFrame, vector: str, out: str, max_categories: int, handle_invalid: str = "error"
):
    """Mark slots with at most ``max_categories`` distinct values categorical (``VectorIndexer``).

    Category 0.0 gets index 0 and the other values ascend; the map is stored
    in the output column's metadata, where the tree learners read it.
    ``handle_invalid="keep"`` maps values unseen at fit time to an extra category.
    """
    return VectorIndexer(
        inputCol=vector, outputCol=out, maxCategories=max_categories, handleInvalid=handle_invalid
    ).fit(df)


def fit_scaler(df: DataFrame, vector: str, out: str):
    """Divide each slot by its sample standard deviation, without centring; constant slots give 0."""
    return StandardScaler(inputCol=vector, outputCol=out, withMean=False, withStd=True).fit(df)


def fit_pca(df: DataFrame, vector: str, out: str, k: int = 1):
    """Top ``k`` principal components of the (centred) sample covariance; projection is uncentred."""
    return PCA(inputCol=vector, outputCol=out, k=k).fit(df)


def categorical_slots(
    df: DataFrame, features: str, n_slots: int, max_categories: int
) -> DataFrame:
    """``(slot, distinct_values, categorical, values)`` for every slot of an array column.

    Distinct (slot, value) pairs are found with one aggregation; the value list
    is gathered only for categorical slots, so no list holds more than
    ``max_categories`` values.  Listed values put 0.0 first, then ascend.
    """
    pairs = df.select(F.posexplode(F.col(features)).alias("slot", "value")).distinct()
    counts = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
    categorical = counts.where(F.col("distinct_values") <= max_categories)
    listed = (
        pairs.join(F.broadcast(categorical.select("slot")), on="slot", how="inner")
        .groupBy("slot")
        .agg(F.sort_array(F.collect_list("value")).alias("_sorted"))
        .select(
            "slot",
            F.concat(
                F.filter("_sorted", lambda v: v == 0.0), F.filter("_sorted", lambda v: v != 0.0)
            ).alias("values"),
        )
    )
    slots = df.sparkSession.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    return (
        slots.join(F.broadcast(counts), on="slot", how="left")
        .join(F.broadcast(listed), on="slot", how="left")
        .select(
            F.col("slot").cast("int"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            (F.coalesce("distinct_values", F.lit(0)) <= max_categories).alias("categorical"),
            F.col("values").cast("array<double>"),
        )
    )


def unit_sign(vector: list[float]) -> list[float]:
    """Flip a direction so that its entry of largest magnitude is positive."""
    if not vector:
        return vector
    pivot = max(range(len(vector)), key=lambda i: abs(vector[i]))
    return [-v for v in vector] if vector[pivot] < 0 else list(vector)
