"""Typical utilization patterns over time: k-means clustering and PCA of normalized series."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, broadcast, col, count, get, lit

from rxtrends.domain import EPSILON
from rxtrends.functions.arrays import array_sum, distance
from rxtrends.operators.series import normalize, get_series_keys
from rxtrends.session import checkpoint

# K-means converges once no centroid moves by more than this many percentage points.
_CLUSTER_TOLERANCE = 0.05
_MAX_ITERATIONS = 100
# A single k-means|| initialization step may sample nothing but one extreme outlier.
_MAX_INIT_STEPS = 8
# Normalized series within this distance of each other are treated as the same shape.
_SHAPE_TOLERANCE = 1e-11
_COMPONENT_SCHEMA = "component int, year int, loading double, variance_share double"


class ClusteringResult(NamedTuple):
    """Each series' ``cluster`` and ``distance`` to its centroid, and each cluster's ``mean``."""

    members: DataFrame
    means: DataFrame


def cluster_shapes(series: DataFrame, num_clusters: int) -> ClusteringResult:
    """Cluster the series with a positive total by running k-means on their percentages.

    All series must cover the same years.
    """
    shapes = _to_percent_shapes(series)
    first_row = shapes.first()
    assigned = (
        _run_k_means(shapes, num_clusters)
        if first_row
        else shapes.withColumn("cluster", lit(0))
    )
    num_years = len(first_row.units) if first_row else 1
    mean = array(*(avg(get("units", offset)) for offset in range(num_years))).alias(
        "mean"
    )
    centroids = checkpoint(
        assigned.groupBy("cluster").agg(count("*").alias("series"), mean)
    )
    # The centroids are safe to broadcast, as there is only one row per cluster.
    members = assigned.join(broadcast(centroids), "cluster").select(
        *get_series_keys(series),
        "cluster",
        distance(col("units"), col("mean")).alias("distance")
    )
    return ClusteringResult(members, centroids)


def compute_principal_components(series: DataFrame, num_components: int) -> DataFrame:
    """Return the leading principal components of the series' percentages.

    Each component is signed so that its largest-magnitude loading is positive. The result is empty
    unless at least two shapes differ.
    """
    spark = series.sparkSession
    shapes = _to_percent_shapes(series)
    first_row = shapes.first()
    if first_row is None or _all_shapes_match(shapes, first_row):
        return spark.createDataFrame([], _COMPONENT_SCHEMA)
    vectors = shapes.select(array_to_vector("units").alias("features"))
    model = PCA(k=num_components, inputCol="features").fit(vectors)
    loadings = model.pc.toArray().T
    largest_loadings = loadings[
        range(num_components), np.abs(loadings).round(12).argmax(axis=1)
    ]
    component, offset = np.indices(loadings.shape).reshape(2, -1)
    columns = {
        "component": component + 1,
        "year": first_row.start_year + offset,
        "loading": (loadings * np.sign(largest_loadings)[:, None]).ravel(),
        "variance_share": model.explainedVariance.toArray()[component],
    }
    return spark.createDataFrame(pa.table(columns), _COMPONENT_SCHEMA)


def _to_percent_shapes(series: DataFrame) -> DataFrame:
    return checkpoint(normalize(series.filter(array_sum(col("units")) > EPSILON)))


def _all_shapes_match(shapes: DataFrame, ref_row: Row) -> bool:
    return shapes.filter(
        distance(col("units"), lit(ref_row.units)) > _SHAPE_TOLERANCE
    ).isEmpty()


def _run_k_means(shapes: DataFrame, k: int) -> DataFrame:
    vectors = shapes.withColumn("features", array_to_vector("units"))
    # The default solver fails when there are fewer than k distinct initial centroids.
    k_means = KMeans(
        k=k,
        solver="row",
        initSteps=min(k, _MAX_INIT_STEPS),
        tol=_CLUSTER_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
        seed=0,
    )
    return k_means.fit(vectors).transform(vectors)
