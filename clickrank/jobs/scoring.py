"""Train models, store their predictions, and report evaluation metrics."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickrank.models.bursts import review_quality, score_bursts
from clickrank.models.carts import predict_purchases, prediction_quality
from clickrank.models.forecast import forecast_quality, forecast_views
from clickrank.models.gaming import score_entries, suspicion_summary
from clickrank.models.recommend import recommend, recommendation_quality
from clickrank.operators.hits import ITEM_VIEWS
from clickrank.operators.ranking import DEFAULT_N
from clickrank.operators.windows import DEFAULT_WINDOW, SlidingWindow
from clickrank.storage.versions import VersionedFolder
from clickrank.storage.workspace import materialize, scratch_space

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


class ModelRun(NamedTuple):
    """The two tables that each run commits to its output folder; ``quality`` is a single row of metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def run_view_forecast(
    events: DataFrame, output_folder: str, cutoff: datetime
) -> ModelRun:
    """Forecast hourly views per item from the cutoff onward and compare the error against two baselines."""
    return _run_model(
        ITEM_VIEWS.of(events),
        partial(forecast_views, cutoff=cutoff),
        forecast_quality,
        output_folder,
    )


def run_cart_prediction(
    events: DataFrame, output_folder: str, cutoff: datetime
) -> ModelRun:
    """Predict the purchase probability of carts from the cutoff onward and report ranking quality."""
    return _run_model(
        events,
        partial(predict_purchases, cutoff=cutoff),
        prediction_quality,
        output_folder,
    )


def run_recommender(
    events: DataFrame, output_folder: str, cutoff: datetime, n: int = DEFAULT_N
) -> ModelRun:
    """Recommend items as of the cutoff and compare hits on later views against a popularity baseline."""
    views = ITEM_VIEWS.of(events)
    evaluate = partial(recommendation_quality, views=views, cutoff=cutoff, n=n)
    return _run_model(
        views, partial(recommend, cutoff=cutoff, n=n), evaluate, output_folder
    )


def run_gaming_detection(
    events: DataFrame,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> ModelRun:
    """Score every leaderboard entry for signs of manipulation and count the flagged entries by reason."""
    return _run_model(
        ITEM_VIEWS.of(events),
        partial(score_entries, window=window, n=n),
        suspicion_summary,
        output_folder,
    )


def run_burst_review(
    events: DataFrame, bans: DataFrame, output_folder: str, cutoff: datetime
) -> ModelRun:
    """Score view bursts from the cutoff onward for manipulation and evaluate the scores against later bans."""
    return _run_model(
        ITEM_VIEWS.of(events),
        partial(score_bursts, bans=bans, cutoff=cutoff),
        review_quality,
        output_folder,
    )


def _run_model(
    events: DataFrame, predict: Transform, evaluate: Transform, output_folder: str
) -> ModelRun:
    store = VersionedFolder(events.sparkSession, output_folder)
    with scratch_space(events.sparkSession, "model"), store.commit() as version:
        predictions = materialize(predict(events), version.table("predictions"))
        metrics = (
            materialize(evaluate(predictions), version.table("quality"))
            .first()
            .asDict()
        )
    logger.info("%s: %s", output_folder, metrics)
    return ModelRun(store.latest(predictions.schema, "predictions"), metrics)
