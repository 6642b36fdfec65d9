"""K-means clustering of regions by seasonal profile."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys
from hazecast.functions.numeric import TOLERANCE, all_finite, stable_mean
from hazecast.storage.scratch import materialize

CLUSTERS = 5

_MONTHS = 12
_PROFILES_PER_PARTITION = 50_000
_MAX_ITERATIONS = 10_000
_MAX_STARTS = 20
_MAX_EXPONENT = 495


def seasonal_profiles(readings_df: DataFrame, keys: Keys) -> DataFrame:
    """Return each region's `profile` of mean readings per calendar month, for regions with all twelve months."""
    monthly_df = readings_df.groupBy(*keys, "month").agg(
        stable_mean("arithmetic_mean").alias("level")
    )
    by_region = monthly_df.filter(all_finite("level")).groupBy(*keys)
    profiles_df = by_region.agg(
        F.expr("sort_array(collect_list(struct(month, level))).level AS profile")
    )
    return profiles_df.filter(f"size(profile) = {_MONTHS}")


def cluster_profiles(
    profiles_df: DataFrame, keys: Keys, clusters: int = CLUSTERS
) -> DataFrame:
    """Return each region's `mean_level`, `cluster_no` (1-based, coldest first) and `distance` to its centroid."""
    profiles_df = materialize(profiles_df)
    scale = _overflow_safe_scale(profiles_df)
    profiles_df = profiles_df.withColumn(
        "profile", F.transform("profile", lambda level: level * scale)
    )
    centroids = sorted(
        _fit_centroids(profiles_df, keys, clusters, TOLERANCE * scale),
        key=lambda c: (sum(c), c),
    )
    candidates_sql = ", ".join(
        f"struct({_distance_to(centroid)} AS distance, {cluster_no} AS cluster_no)"
        for cluster_no, centroid in enumerate(centroids or [[0.0] * _MONTHS], start=1)
    )
    nearest_df = profiles_df.selectExpr(
        *keys,
        f"aggregate(profile, 0D, (total, level) -> total + level) / {_MONTHS} AS mean_level",
        f"array_min(array({candidates_sql})) AS nearest",
    )
    mean_level, distance = (
        F.col(name) / scale for name in ("mean_level", "nearest.distance")
    )
    return nearest_df.select(
        *keys,
        mean_level.alias("mean_level"),
        "nearest.cluster_no",
        distance.alias("distance"),
    )


def _overflow_safe_scale(profiles_df: DataFrame) -> float:
    """Return a scale factor that keeps squared distances from overflowing. A power of two loses no precision."""
    max_abs_value = profiles_df.selectExpr(
        "max(greatest(array_max(profile), -array_min(profile)))"
    ).first()[0]
    return 2.0 ** min(0, _MAX_EXPONENT - math.frexp(max_abs_value or 0.0)[1])


def _distance_to(centroid: list[float]) -> str:
    return f"sqrt({' + '.join(f'pow(profile[{month}] - ({level!r}D), 2)' for month, level in enumerate(centroid))})"


def _fit_centroids(
    profiles_df: DataFrame, keys: Keys, clusters: int, tolerance: float
) -> list[list[float]]:
    """Return the centroids of `clusters` non-empty clusters, or the distinct profiles if there are at most that many."""
    if clusters < 2:
        raise ValueError("clustering needs at least two clusters")
    distinct_profiles = profiles_df.select("profile").distinct().take(clusters + 1)
    if len(distinct_profiles) <= clusters:
        return [row.profile for row in distinct_profiles]
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    num_partitions = math.ceil(profiles_df.count() / _PROFILES_PER_PARTITION)
    partitioned_df = profiles_df.repartition(
        num_partitions, *keys
    ).sortWithinPartitions(*keys)
    features_df = partitioned_df.select(array_to_vector("profile").alias("features"))
    for seed in range(_MAX_STARTS):
        model = _fit_kmeans(features_df, clusters, seed, tolerance)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")


def _fit_kmeans(
    features_df: DataFrame, clusters: int, seed: int, tolerance: float
) -> KMeansModel:
    """Run k-means to convergence, so that each centroid is the mean of the profiles nearest to it."""
    return KMeans(
        k=clusters,
        initSteps=clusters,
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    ).fit(features_df)
