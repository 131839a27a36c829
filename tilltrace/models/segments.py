"""Segment users with k-means clustering on their action counts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.records import is_action
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import cached, materialize

COUNTED_ACTIONS = {
    "n_logins": "LoginReq",
    "n_catalog": "CatalogReq",
    "n_products": "CatalogProductReq",
    "n_cart": "CardActionReq",
    "n_payments": "PaymentReq",
}

# k-means converges to a local optimum, so run several initializations and keep the lowest-cost result.
N_STARTS = 4

POINTS_PER_TASK = 200_000


def count_user_actions(records: DataFrame) -> DataFrame:
    """Count each of the `COUNTED_ACTIONS` per user."""
    counts = (
        F.count_if(is_action(action)).alias(name)
        for name, action in COUNTED_ACTIONS.items()
    )
    return records.groupBy("user_id").agg(*counts)


def _build_log_features() -> list[Column]:
    """Build a user's features, log-scaled so that outliers such as crawlers do not dominate the clustering."""
    return [F.log1p(name) for name in COUNTED_ACTIONS]


def _squared_distance(center: Column | list[float]) -> Column:
    return sum(
        (coordinate - center[axis]) ** 2
        for axis, coordinate in enumerate(_build_log_features())
    )


def fit_segments(action_counts: DataFrame, n_segments: int = 4) -> Column:
    """Cluster the users and return an expression for a user's segment, numbered from least to most active."""
    distinct_points = materialize(
        action_counts.groupBy(*COUNTED_ACTIONS).agg(F.count("*").alias("n_users"))
    )
    n_points = distinct_points.count()
    k = min(n_segments, n_points)
    if k < 2:
        return F.lit(0)
    # Random initialization depends on partitioning and row order, so derive both from the data alone.
    points = (
        distinct_points.repartition(n_points // POINTS_PER_TASK + 1, *COUNTED_ACTIONS)
        .sortWithinPartitions(*COUNTED_ACTIONS)
        .select(
            "n_users",
            array_to_vector(F.array(*_build_log_features())).alias("features"),
        )
    )

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=k, seed=seed, initMode="random", weightCol="n_users", tol=0.01
        ).fit(points)
        return model.summary.trainingCost, sorted(
            (center.tolist() for center in model.clusterCenters()), key=sum
        )

    with cached(points):
        _, centers = min(
            run_concurrently(
                action_counts.sparkSession,
                *(partial(fit, seed) for seed in range(N_STARTS)),
            )
        )
    distances = F.array(*map(_squared_distance, centers))
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def compute_segment_centers(members: DataFrame) -> DataFrame:
    """Compute the size and centroid of each `segment`."""
    center = F.array(*map(F.avg, _build_log_features()))
    return members.groupBy("segment").agg(
        F.count("*").alias("n_users"), center.alias("center")
    )


def with_distance(members: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each user's `distance` to their segment's center. `centers` has one row per segment, so it is broadcast."""
    distance = F.sqrt(_squared_distance(F.col("center"))).alias("distance")
    return members.join(F.broadcast(centers), "segment").select(
        *members.columns, distance
    )
