"""Approximate queries backed by fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.analyses import estimates, lateness
from clickrank.jobs import reach
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS, read_views
from clickrank.storage.workspace import new_scratch_path


def approx_top_items(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each window's top five items without per-item counts, with error at most 0.5% of the window's views."""
    leaderboard = estimates.estimate_leaderboard(
        read_views(spark, data_folder), "item_id"
    )
    return leaderboard.withColumnRenamed("event_cnt", "window_view_cnt")


def approx_window_viewers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the number of distinct viewers per window without storing the set of users."""
    return estimates.estimate_distinct_viewers(read_views(spark, data_folder))


def approx_category_reach(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per category from stored daily sketches."""
    return reach.add_to_reach(
        BEHAVIOR_EVENTS.read(spark, data_folder), new_scratch_path(spark, "audiences")
    )


def approx_arrival_delays(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate hourly arrival delay percentiles for behavior events and web requests, to monitor the collectors."""
    return lateness.estimate_arrival_delays(
        {
            "behavior": BEHAVIOR_EVENTS.read(spark, data_folder),
            "access": ACCESS_EVENTS.read(spark, data_folder),
        }
    )
