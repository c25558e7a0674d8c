"""K-means clustering of users by heart rate, activity and sleep."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, exact, named
from vitalframe.learning import models
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import materialize

NUM_CLUSTERS = 5

_FEATURES = {
    "mean_hr": "avg_hr",
    "mean_steps": "total_steps",
    "mean_sleep_mins": "sleep_mins",
}
_USERS_PER_TASK = 500_000


def cluster_users(
    daily_df: DataFrame, folder: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign a k-means ``cluster`` to each user with all three features, and save the centroids.

    Clusters are numbered in ascending order of centroid heart rate.
    """
    feature_means = named(
        **{name: exact.mean(source_col) for name, source_col in _FEATURES.items()}
    )
    users_df = _with_standardized_features(
        materialize(daily_df.groupBy("user_id").agg(*feature_means).dropna())
    )
    cluster_expr = _nearest_centroid_expr(_fit_centroids(users_df, num_clusters))
    clustered_df = users_df.withColumns(named_exprs(cluster=cluster_expr)).drop("point")

    cluster_aggs = named(
        users="count(1)", **{name: f"avg({name})" for name in _FEATURES}
    )
    store(clustered_df.groupBy("cluster").agg(*cluster_aggs), f"{folder}/centres")
    return clustered_df


def _with_standardized_features(users_df: DataFrame) -> DataFrame:
    """Add ``point``, an array of feature z-scores. Zero-variance features are set to 0."""
    stats_df = users_df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    )
    z_score_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(_FEATURES, stats_df.first(), strict=True)
    ]
    return users_df.withColumns(named_exprs(point=f"array({', '.join(z_score_exprs)})"))


def _fit_centroids(users_df: DataFrame, num_clusters: int) -> list[list[float]]:
    num_users, approx_distinct = users_df.selectExpr(
        "count(1)", "approx_count_distinct(point)"
    ).first()
    # MLlib fails with fewer distinct points than clusters, so use the points as centroids instead.
    if approx_distinct <= 2 * num_clusters:
        distinct_points = [
            row.point
            for row in users_df.select("point").distinct().take(num_clusters + 1)
        ]
        if len(distinct_points) <= num_clusters:
            return sorted(distinct_points) or [[0.0] * len(_FEATURES)]

    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    partitioned_df = users_df.repartition(
        math.ceil(num_users / _USERS_PER_TASK), "user_id"
    )
    vectors_df = partitioned_df.sortWithinPartitions("user_id").select(
        models.to_feature_vector("point")
    )
    model = KMeans(k=num_clusters, seed=0, tol=0.005, maxIter=200).fit(vectors_df)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid_expr(centroids: list[list[float]]) -> str:
    """Build a SQL expression for the index of the centroid nearest to ``point``."""

    def distance_struct_expr(index: int, centroid: list[float]) -> str:
        squared_diffs = (
            f"power(point[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(centroid)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {index} AS number)"

    candidates = ", ".join(
        distance_struct_expr(index, centroid)
        for index, centroid in enumerate(centroids)
    )
    return f"array_min(array({candidates})).number"
