"""Cluster symbols by their hour-of-day volatility profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.functions.clock import HOUR, interval_seconds
from tickloom.operators.indicators import with_log_returns
from tickloom.operators.ordered import OrderedRows
from tickloom.session import materialize

HOURS = range(24)

_MAX_STEP_SECONDS = 2 * HOUR
_PROFILES_PER_TASK = 100_000

# K-means always converges, but Spark requires an iteration limit, so use the largest it accepts.
_MAX_ITERATIONS = 2**31 - 1


def build_hourly_profiles(ticks: DataFrame) -> DataFrame:
    """Build each symbol's ``profile`` of 24 hourly medians, normalized to sum to 1.

    Each is the exact median of absolute log returns spanning at most two hours. Symbols whose
    medians are all zero are excluded.
    """
    within_max_gap = col("tick_time") - col("previous_time") <= interval_seconds(
        _MAX_STEP_SECONDS
    )
    returns = (
        with_log_returns(ticks)
        .where(within_max_gap)
        .withColumn("hour", F.hour("tick_time"))
    )
    abs_returns = materialize(
        returns.select("id", "symbol", "hour", F.abs("log_return").alias("move"))
    )
    with_medians = OrderedRows.of(
        abs_returns, ["symbol", "hour"], ["move", "id"]
    ).with_median("median")
    medians = with_medians.frame().select("symbol", "hour", "median").distinct()
    medians_by_symbol = medians.groupBy("symbol").agg(
        map_from_entries(collect_list(struct("hour", "median"))).alias("by_hour")
    )
    hourly_medians = array(
        *(coalesce(col("by_hour")[hour], lit(0.0)) for hour in HOURS)
    )
    return (
        medians_by_symbol.withColumn("medians", hourly_medians)
        .withColumn("total", aggregate("medians", lit(0.0), lambda acc, x: acc + x))
        .where(col("total") > 0)
        .select(
            "symbol", transform("medians", lambda m: m / col("total")).alias("profile")
        )
    )


def _compute_centroids(clustered: DataFrame) -> dict[int, list[float]]:
    # Decimal sums don't depend on the order of addition, which keeps the centroids deterministic.
    shares = (col("profile")[hour].cast("decimal(19,18)") for hour in HOURS)
    centroid = array(*(avg(share).cast("double") for share in shares))
    return dict(sorted(clustered.groupBy("cluster_no").agg(centroid).collect()))


def _distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    centroid = coalesce(
        *(when(col("cluster_no") == n, lit(center)) for n, center in centroids.items())
    )
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Cluster profiles deterministically with k-means.

    Returns each symbol's ``cluster_no`` and ``distance`` to its centroid, along with the centroids.
    """
    profiles = materialize(profiles)
    profile_count = profiles.count()
    if profile_count == 0:
        placeholder_cols = lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        return profiles.select("symbol", *placeholder_cols), {}

    # Initialization samples per partition, so partitioning and order must depend only on the data.
    points = (
        profiles.repartition(profile_count // _PROFILES_PER_TASK + 2, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", array_to_vector(col("profile")))
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, solver="row", predictionCol="cluster_no"
    )
    k_means.setMaxIter(_MAX_ITERATIONS)
    clustered = k_means.fit(points).transform(points).drop("features")
    centroids = _compute_centroids(clustered)

    # K-means can leave a cluster empty. Reseed it with the profile farthest from its own centroid.
    for empty_cluster in sorted(set(range(num_clusters)) - set(centroids)):
        distinct_counts = clustered.groupBy("cluster_no").agg(
            count_distinct("profile").alias("kinds")
        )
        splittable_clusters = [
            row.cluster_no for row in distinct_counts.where("kinds > 1").collect()
        ]
        if not splittable_clusters:
            break
        candidates = clustered.where(col("cluster_no").isin(splittable_clusters))
        farthest = candidates.orderBy(
            _distance_to_centroid(centroids).desc(), "symbol"
        ).first()
        reassignment = when(col("profile") == lit(farthest.profile), empty_cluster)
        clustered = clustered.withColumn(
            "cluster_no", coalesce(reassignment, "cluster_no")
        )
        centroids = _compute_centroids(clustered)

    distance = _distance_to_centroid(centroids).alias("distance")
    return clustered.select("symbol", "cluster_no", distance), centroids
