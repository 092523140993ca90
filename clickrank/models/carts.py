"""Predict which cart events convert to a purchase."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    unix_millis,
    when,
)

from clickrank.functions.epoch import HOUR, to_epoch_ms, to_millis, period_number
from clickrank.models.logistic import fit_probability
from clickrank.operators.hits import BUY, CART, FAVOURITE, filter_not_null
from clickrank.operators.joins import join_lookup
from clickrank.operators.ordered import count_in_range
from clickrank.storage.workspace import materialize

# Weight of the prior, in carts, when smoothing a conversion rate toward the rate of its parent group.
_PRIOR_CARTS = 10

_SCORE_BINS = 10_000


def predict_purchases(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Return each cart at or after ``cutoff`` with its predicted ``score`` and whether it was ``bought`` within ``horizon``.

    Fits a logistic regression on carts whose horizon had elapsed by ``cutoff``. The features are those carts'
    conversion rates by category, item and user, and whether the user favourited the item in the preceding horizon.
    """
    carts = materialize(_label_carts(events, horizon)).withColumn(
        "known", col("cart_ms") + to_millis(horizon) <= to_epoch_ms(cutoff)
    )
    train_cnt, bought_cnt = (
        carts.filter("known").agg(count("*"), count_if("bought")).first()
    )
    base_rate = lit((bought_cnt + 1) / (train_cnt + 2))

    if 0 < bought_cnt < train_cnt:
        train_df = carts.filter("known")
        carts = _with_conversion_rate(carts, train_df, "category_id", prior=base_rate)
        carts = _with_conversion_rate(
            carts, train_df, "item_id", prior=col("category_id_rate")
        )
        carts = _with_conversion_rate(carts, train_df, "user_id", prior=base_rate)
        features = {
            f"{key}_odds": _log_odds(col(f"{key}_rate"))
            for key in ("category_id", "item_id", "user_id")
        }
        features["interest"] = col("favoured").cast("double")
        carts = materialize(carts.withColumns(features))
        scored = carts.withColumn(
            "score", fit_probability(carts.filter("known"), list(features), "bought")
        )
    else:
        scored = carts.withColumn("score", base_rate)
    return scored.filter(col("cart_ms") >= to_epoch_ms(cutoff)).select(
        "user_id", "item_id", "cart_ms", "bought", "score"
    )


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Return cart counts by outcome and the ROC ``auc``, approximated from a histogram of scores."""
    bins = predictions.groupBy(floor(col("score") * _SCORE_BINS).alias("bin")).agg(
        count_if("bought").alias("bought_cnt"),
        count_if(~col("bought")).alias("other_cnt"),
    )

    def add_bin(acc: Column, score_bin: Column) -> Column:
        concordant_pairs = score_bin["bought_cnt"] * (
            acc["others"] + score_bin["other_cnt"] / 2
        )
        return struct(
            (acc["others"] + score_bin["other_cnt"]).alias("others"),
            (acc["wins"] + concordant_pairs).alias("wins"),
        )

    sorted_bins = sort_array(collect_list(struct(*bins.columns)))
    concordant_pairs = aggregate(
        sorted_bins, struct(lit(0.0).alias("others"), lit(0.0).alias("wins")), add_bin
    )["wins"]
    return bins.agg(
        F.sum("bought_cnt").alias("bought_cnt"),
        F.sum("other_cnt").alias("other_cnt"),
        try_divide(
            concordant_pairs, F.sum("bought_cnt").cast("double") * F.sum("other_cnt")
        ).alias("auc"),
    )


def _label_carts(events: DataFrame, horizon: timedelta) -> DataFrame:
    """Flag whether each distinct cart was ``bought`` within the next ``horizon`` and ``favoured`` within the previous one.

    Events are partitioned by user, item and horizon-length period. Favourites are replicated to the next period and
    purchases to the previous one, so that matches across period boundaries are found.
    """
    behavior = col("behavior")
    distinct_events = (
        filter_not_null(events, "user_id", "item_id", "ts")
        .filter(behavior.isin(FAVOURITE, CART, BUY))
        .groupBy("user_id", "item_id", unix_millis("ts").alias("cart_ms"), "behavior")
        .agg(F.min("category_id").alias("category_id"))
    )
    period = period_number(col("cart_ms"), horizon)
    periods = when(behavior == FAVOURITE, array(period, period + 1)).when(
        behavior == BUY, array(period, period - 1)
    )
    window = Window.partitionBy("user_id", "item_id", "period").orderBy("cart_ms")
    return (
        distinct_events.withColumn("period", explode(periods.otherwise(array(period))))
        .withColumn(
            "bought", count_in_range(behavior == BUY, window, 0, to_millis(horizon)) > 0
        )
        .withColumn(
            "favoured",
            count_in_range(behavior == FAVOURITE, window, -to_millis(horizon), 0) > 0,
        )
        .filter(behavior == CART)
        .drop("behavior", "period")
    )


def _with_conversion_rate(
    carts: DataFrame, train_df: DataFrame, key: str, prior: Column
) -> DataFrame:
    """Add ``<key>_rate``: the smoothed leave-one-out conversion rate of the training carts with the same key."""
    by_key = filter_not_null(train_df, key).groupBy(key)
    totals = by_key.agg(
        count("*").alias("cart_cnt"), count_if("bought").alias("bought_cnt")
    )
    loo_cart_cnt = coalesce(col("cart_cnt") - col("known").cast("int"), lit(0))
    loo_bought_cnt = coalesce(
        col("bought_cnt") - (col("known") & col("bought")).cast("int"), lit(0)
    )
    rate = (loo_bought_cnt + prior * _PRIOR_CARTS) / (loo_cart_cnt + _PRIOR_CARTS)
    return (
        join_lookup(carts, totals, [key], "left")
        .withColumn(f"{key}_rate", rate)
        .drop("cart_cnt", "bought_cnt")
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
