"""K-means clustering and principal component analysis of visible daylight spectra."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    get,
    lit,
    max_by,
    rint,
    sqrt,
    struct,
    transform,
    zip_with,
)

from daylume.analysis.spectra import VISIBLE_GRID
from daylume.functions.arrays import array_literal
from daylume.models.reports import load_json, save_json
from daylume.operators.reshape import create_literal_df
from daylume.workspace import materialize

COMPONENT_SCHEMA = "component int, wl int, mean_ird double, variance double, share double, loading double"

# Round shapes before comparing them, so floating-point error from normalisation does not make equal shapes differ.
_SHAPE_DECIMALS = 11


def cluster_shapes(
    vectors_df: DataFrame, model_dir: str, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster files with k-means, normalising each spectrum by its sum to remove the effect of brightness.

    Returns each file's ``cluster``, the cluster size as ``members``, and the ``distance`` to the cluster's mean shape.
    The mean shapes are saved to ``model_dir``.
    """
    shapes_df = materialize(_normalise_spectra(vectors_df), "shapes")
    spark = shapes_df.sparkSession
    centroids = []
    if not shapes_df.isEmpty():
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-5)
        model = kmeans.fit(
            shapes_df.select(array_to_vector("comparable").alias("features"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, cluster_stats = _reseed_empty_clusters(
        shapes_df, centroids, num_clusters
    )

    means = [stats.mean.toArray().tolist() for stats in cluster_stats]
    save_json(spark, model_dir, "centres", {"wl": list(VISIBLE_GRID), "centres": means})
    cluster_mean = get(array_literal(means, "array<array<double>>"), "cluster")
    return shapes_df.withColumn(
        "cluster", _nearest_centroid(centroids)["cluster"]
    ).select(
        "file_path",
        "cluster",
        get(
            array_literal([stats.members for stats in cluster_stats], "array<bigint>"),
            "cluster",
        ).alias("members"),
        sqrt(_squared_distance(col("shape"), cluster_mean)).alias("distance"),
    )


def assign_clusters(vectors_df: DataFrame, model_dir: str) -> DataFrame:
    """Assign each new file to the ``cluster`` with the nearest saved centroid."""
    centroids = load_json(vectors_df.sparkSession, model_dir, "centres")["centres"]
    return _normalise_spectra(vectors_df).select(
        "file_path", _nearest_centroid(centroids)["cluster"].alias("cluster")
    )


def compute_principal_components(
    vectors_df: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the top principal components of the visible spectra, one row per component and wavelength.

    Each component's sign is chosen so that its largest absolute loading is positive. The result is empty unless
    there are at least two distinct spectra.
    """
    features_df = materialize(vectors_df.select("vector"), "vectors").select(
        array_to_vector("vector").alias("features")
    )
    rows = []
    if not features_df.isEmpty():
        metrics = Summarizer.metrics("mean", "variance", "min", "max")
        summary = features_df.agg(metrics.summary(col("features"))).first()[0]
        if summary["min"] != summary["max"]:
            model = PCA(k=num_components, inputCol="features").fit(features_df)
            total_variance = summary["variance"].toArray().sum()
            for component, (axis, ratio) in enumerate(
                zip(model.pc.toArray().T, model.explainedVariance), start=1
            ):
                loadings = axis * np.sign(axis[np.abs(axis).argmax()])
                points = zip(VISIBLE_GRID, summary["mean"].toArray(), loadings)
                rows += [
                    (component, wl, mean, ratio * total_variance, ratio, loading)
                    for wl, mean, loading in points
                ]
    return create_literal_df(vectors_df.sparkSession, rows, COMPONENT_SCHEMA)


def _normalise_spectra(vectors_df: DataFrame) -> DataFrame:
    scale = 10.0**_SHAPE_DECIMALS
    return (
        vectors_df.withColumn(
            "total", aggregate("vector", lit(0.0), lambda acc, x: acc + x)
        )
        .filter(array_max("vector") > 0)
        .select(
            "file_path",
            "total",
            transform("vector", lambda x: x / col("total")).alias("shape"),
        )
        .withColumn("comparable", transform("shape", lambda x: rint(x * scale) / scale))
    )


def _squared_distance(shape: Column, centroid: Column) -> Column:
    differences = zip_with(shape, centroid, lambda x, y: x - y)
    return aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def distance_struct(centroid: Column, index: Column) -> Column:
        return struct(
            _squared_distance(col("comparable"), centroid).alias("gap"),
            index.alias("cluster"),
        )

    return array_min(
        transform(array_literal(centroids, "array<array<double>>"), distance_struct)
    )


def _reseed_empty_clusters(
    shapes_df: DataFrame, centroids: list[list[float]], num_clusters: int
) -> tuple[list, list]:
    """Reseed empty clusters, and return the centroids along with each cluster's size and mean shape.

    k-means can return fewer clusters than requested. The shape farthest from its centroid then seeds a new cluster,
    until there are ``num_clusters`` or every shape coincides with a centroid.
    """
    while True:
        assigned_df = shapes_df.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).select("*", "nearest.*")
        cluster_stats = sorted(
            assigned_df.groupBy("cluster")
            .agg(
                count("*").alias("members"),
                Summarizer.mean(array_to_vector("shape")).alias("mean"),
                F.max("gap").alias("gap"),
                max_by("comparable", "gap").alias("farthest"),
            )
            .collect()
        )
        centroids = [centroids[stats.cluster] for stats in cluster_stats]
        widest = max(cluster_stats, key=lambda stats: stats.gap, default=None)
        if (
            len(cluster_stats) == num_clusters
            or widest is None
            or widest.gap < 100.0 ** -(_SHAPE_DECIMALS + 1)
        ):
            return centroids, cluster_stats
        centroids.append(widest.farthest)
