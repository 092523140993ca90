"""Models trained on the stored behavior events. Predictions are evaluated from ``cutoff`` onward."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickrank.jobs import scoring
from clickrank.models import rhythms
from clickrank.sources.tables import (
    ACCOUNT_BANS,
    BEHAVIOR_EVENTS,
    MARKET_EVENTS,
    read_views,
)
from clickrank.storage.workspace import new_scratch_path

DEFAULT_CUTOFF = datetime(2024, 3, 2, tzinfo=UTC)


def forecast_item_views(
    spark: SparkSession, data_folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each item's forecast and actual views for the next hour, to identify upcoming top items early."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    return scoring.run_view_forecast(
        events, new_scratch_path(spark, "forecast"), cutoff
    ).predictions


def predict_cart_purchases(
    spark: SparkSession, data_folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each cart's predicted probability of a purchase within an hour, along with the actual outcome."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    return scoring.run_cart_prediction(
        events, new_scratch_path(spark, "carts"), cutoff
    ).predictions


def recommend_items(
    spark: SparkSession, data_folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five unseen items per user, aiming to outperform the popularity baseline."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    return scoring.run_recommender(
        events, new_scratch_path(spark, "recommendations"), cutoff
    ).predictions


def cluster_category_rhythms(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group categories into four clusters by hourly traffic profile, to separate daily seasonality from trends."""
    return rhythms.cluster_hourly_profiles(read_views(spark, data_folder))


def detect_leaderboard_gaming(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score every leaderboard entry for signs of repeated reloads or coordinated accounts."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    return scoring.run_gaming_detection(
        events, new_scratch_path(spark, "gaming")
    ).predictions


def review_market_bursts(
    spark: SparkSession, data_folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score marketplace view bursts for fraud rings and repeated reloads, using a model trained on earlier bans."""
    events = MARKET_EVENTS.read(spark, data_folder)
    bans = ACCOUNT_BANS.read(spark, data_folder)
    return scoring.run_burst_review(
        events, bans, new_scratch_path(spark, "bursts"), cutoff
    ).predictions
