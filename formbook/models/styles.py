"""Cluster teams by playing style: shots taken, shots faced, scoring and reliance on one player."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.functions.results import row_count
from formbook.sources.artifacts import new_run
from formbook.sources.sizes import choose_partition_count
from formbook.sources.workspace import checkpoint

STYLE_FEATURES = (
    "mean_shots_for",
    "mean_shots_against",
    "mean_goals_for",
    "player_1_share",
)
VALID_COUNT_RANGE = (0, 99)

_RESTARTS = 6
Centroids = list[list[float]]


def build_style_features(matches: DataFrame, min_matches: int = 10) -> DataFrame:
    """Compute ``STYLE_FEATURES`` for each team that has enough matches with valid counts."""
    mean_cols = ("shots_for", "shots_against", "goals_for")
    for name in (*mean_cols, "player_1_goals"):
        matches = matches.filter(F.col(name).between(*VALID_COUNT_RANGE))
    goal_share = F.try_divide(F.sum("player_1_goals"), F.sum("goals_for"))
    return (
        matches.groupBy("team_id")
        .agg(
            row_count("matches"),
            *(F.avg(name).alias(f"mean_{name}") for name in mean_cols),
            F.coalesce(goal_share, F.lit(0.0)).alias("player_1_share"),
        )
        .filter(F.col("matches") >= min_matches)
        .drop("matches")
    )


def cluster_styles(matches: DataFrame, folder: str, num_clusters: int = 5) -> DataFrame:
    """Return each team's features and k-means ``cluster``, and save ``style_centres.parquet``.

    Features are standardized first. The best of several seeded runs is kept, and cluster ids follow
    the sort order of the centroids, so the result is deterministic.
    """
    spark = matches.sparkSession
    # Seeded sampling is reproducible only if every partition holds the same rows in the same order.
    num_partitions = choose_partition_count(matches)
    teams = checkpoint(
        build_style_features(matches)
        .repartition(num_partitions, "team_id")
        .sortWithinPartitions("team_id")
    )
    feature_stats = teams.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in STYLE_FEATURES
        )
    ).first()
    if feature_stats[0][0] is None:
        return teams.withColumn("cluster", F.lit(None).cast("int"))

    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
    ]
    points = teams.withColumn("features", F.array(*standardized))
    centroids = _fill_empty_clusters(
        points, _fit_best_centroids(points, num_clusters), num_clusters
    )

    centroid_records = [
        {"cluster": cluster_id}
        | {
            name: mean + value * stddev
            for name, value, (mean, stddev) in zip(
                STYLE_FEATURES, centroid, feature_stats
            )
        }
        for cluster_id, centroid in enumerate(centroids)
    ]
    with new_run(spark, folder) as run:
        run.write_records(spark, "style_centres", centroid_records)
    return points.withColumn("cluster", _nearest_centroid(centroids)["cluster"]).drop(
        "features"
    )


def _fit_best_centroids(points: DataFrame, num_clusters: int) -> Centroids:
    vectors = points.select(array_to_vector(F.col("features")).alias("features"))

    def fit_kmeans(seed: int) -> tuple[float, int, Centroids]:
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=2e-3).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        return round(model.summary.trainingCost, 6), seed, centroids

    return min(map_concurrently(points.sparkSession, fit_kmeans, range(_RESTARTS)))[-1]


def _fill_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while True:
        centroids = sorted(centroids)
        nearest = _nearest_centroid(centroids)
        assigned_ids, (max_distance, farthest_point) = points.agg(
            F.collect_set(nearest["cluster"]),
            F.max(F.struct(nearest["distance"], "features")),
        ).first()
        centroids = [centroids[cluster_id] for cluster_id in sorted(assigned_ids)]
        if len(centroids) == num_clusters or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""

    def build_distance_sql(cluster_id: int, centroid: Sequence[float]) -> str:
        squared_diffs = (
            f"pow(features[{axis}] - {value:.17e}, 2)"
            for axis, value in enumerate(centroid)
        )
        return (
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster_id} AS cluster)"
        )

    return F.expr(
        f"array_min(array({', '.join(starmap(build_distance_sql, enumerate(centroids)))}))"
    )
