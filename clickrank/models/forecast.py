"""Forecast each active item's views for the next clock hour."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    unix_millis,
    when,
)

from clickrank.functions.epoch import (
    HOUR,
    MINUTE,
    to_epoch_ms,
    to_millis,
    period_start_ms,
)
from clickrank.operators.joins import join_lookup
from clickrank.storage.workspace import materialize

# Cap on views per user, item and hour. Views above it are treated as reloads, which have little predictive value.
_ORDINARY_VIEWS = 4

_FEATURES = [
    "last_hour",
    "last_30_minutes",
    "last_10_minutes",
    "recent_reloads",
    "hour_before_last",
    "day_before",
]


def forecast_views(views: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``forecast_cnt`` and ``actual_cnt`` per item and hour, starting at ``cutoff``.

    The output covers hours that have views, and items that were viewed in the preceding hour.

    A linear regression is trained on the hours that ended by ``cutoff``. Features use only data from before the target
    hour: the trend within the previous hour and the item's volume over the preceding day. If there is no training data,
    the forecast falls back to ``prev_cnt``, the previous hour's view count.
    """
    hourly_features = materialize(_build_hourly_features(views))
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        hourly_features
    )
    start = col("hour_start_ms")
    train_df = assembled.filter(start + to_millis(HOUR) <= to_epoch_ms(cutoff))
    active_hours = hourly_features.select(
        (start - to_millis(HOUR)).alias("hour_start_ms")
    ).distinct()
    test_df = join_lookup(
        assembled.filter(start >= to_epoch_ms(cutoff)),
        active_hours,
        ["hour_start_ms"],
        "left_semi",
    )

    if not train_df.isEmpty():
        test_df = (
            LinearRegression(labelCol="actual_cnt", regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    else:
        test_df = test_df.withColumn("prediction", col("prev_cnt").cast("double"))
    forecast = greatest(col("prediction"), lit(0.0))
    return test_df.select(
        "item_id",
        "hour_start_ms",
        "prev_cnt",
        "actual_cnt",
        forecast.alias("forecast_cnt"),
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of squared errors for the model and for the previous-hour and zero baselines."""
    predictions = {
        "model_error": col("forecast_cnt"),
        "last_hour_error": col("prev_cnt"),
        "zero_error": lit(0),
    }
    errors = (
        F.sum(F.pow(prediction - col("actual_cnt"), 2)).alias(name)
        for name, prediction in predictions.items()
    )
    return forecasts.agg(count("*").alias("row_cnt"), *errors)


def _build_hourly_features(views: DataFrame) -> DataFrame:
    """Build the features and label for each item and hour where the item was viewed in the preceding hour."""
    time_ms = unix_millis("ts")
    next_hour_ms = period_start_ms(time_ms, HOUR) + to_millis(HOUR)
    view_weight = when(isnull("user_id"), 1.0).otherwise(
        least(lit(1.0), _ORDINARY_VIEWS / col("cnt"))
    )
    item_window = Window.partitionBy("item_id").orderBy("hour_start_ms")

    def count_recent(minutes: int) -> Column:
        return count_if(next_hour_ms - time_ms <= to_millis(minutes * MINUTE))

    def sum_over_hours(column: str, start_offset: int, end_offset: int) -> Column:
        frame = item_window.rangeBetween(
            start_offset * to_millis(HOUR), end_offset * to_millis(HOUR)
        )
        return coalesce(F.sum(column).over(frame), lit(0))

    return (
        views.groupBy("item_id", next_hour_ms.alias("hour_start_ms"), "user_id")
        .agg(
            count("*").alias("cnt"),
            count_recent(30).alias("cnt_30"),
            count_recent(10).alias("cnt_10"),
        )
        .groupBy("item_id", "hour_start_ms")
        .agg(
            F.sum("cnt").alias("prev_cnt"),
            F.sum(col("cnt") * view_weight).alias("last_hour"),
            F.sum(col("cnt_30") * view_weight).alias("last_30_minutes"),
            F.sum(col("cnt_10") * view_weight).alias("last_10_minutes"),
            F.sum(col("cnt_10") * (1 - view_weight)).alias("recent_reloads"),
        )
        .withColumns(
            {
                "hour_before_last": sum_over_hours("last_hour", -1, -1),
                "day_before": sum_over_hours("last_hour", -24, -1),
                "actual_cnt": sum_over_hours("prev_cnt", 1, 1),
            }
        )
    )
