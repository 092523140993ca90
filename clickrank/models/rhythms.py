"""Cluster categories by their hour-of-day view distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    get,
    lit,
    pmod,
    unix_millis,
    when,
    zip_with,
)

from clickrank.functions.epoch import HOUR, period_number
from clickrank.operators.hits import filter_not_null
from clickrank.storage.workspace import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_MAX_SEEDS = 20


def cluster_hourly_profiles(
    views: DataFrame, num_clusters: int = 4, min_views: int = 50
) -> DataFrame:
    """Cluster categories with at least ``min_views`` views by profile: the fraction of their views in each UTC hour.

    Produces ``num_clusters`` non-empty clusters, capped at the number of distinct profiles and numbered from 0 in order
    of minimum category id. ``sq_distance`` is the squared distance from a profile to its cluster's centroid.
    """
    profiles = materialize(_build_hourly_profiles(views, min_views))
    labelled = _assign_clusters(
        profiles, profiles.select("profile").distinct().limit(num_clusters).count()
    )
    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    clusters = (
        labelled.groupBy("label")
        .agg(F.min("category_id").alias("smallest"), centroid.alias("centre"))
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.smallest)

    labels = lit([cluster.label for cluster in clusters]).cast("array<int>")
    centroids = lit([cluster.centre for cluster in clusters]).cast(
        "array<array<double>>"
    )
    return labelled.withColumn(
        "cluster_id", (array_position(labels, col("label")) - 1).cast("int")
    ).select(
        "category_id",
        "view_cnt",
        (array_position("profile", array_max("profile")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        _squared_distance(col("profile"), get(centroids, col("cluster_id"))).alias(
            "sq_distance"
        ),
    )


def _build_hourly_profiles(views: DataFrame, min_views: int) -> DataFrame:
    hour_of_day = pmod(period_number(unix_millis("ts"), HOUR), lit(len(_HOURS)))
    shares = (
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / F.sum("count")
        for hour in _HOURS
    )
    return (
        filter_not_null(views, "category_id")
        .groupBy("category_id", hour_of_day.alias("hour"))
        .count()
        .groupBy("category_id")
        .agg(F.sum("count").alias("view_cnt"), array(*shares).alias("profile"))
        .filter(col("view_cnt") >= min_views)
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and add each profile's cluster assignment as ``label``."""
    if num_clusters < 2:
        return profiles.withColumn("label", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_SEEDS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
            predictionCol="label",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(f"k-means left a cluster empty from each of {_MAX_SEEDS} starts")


def _squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
