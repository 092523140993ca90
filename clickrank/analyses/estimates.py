"""Approximate leaderboards and viewer counts from fixed-size sketches, for data too large to count exactly.

Events are aggregated into one sketch per window span, and the sketches are then merged per window. Viewer counts use
theta sketches, whose estimates depend only on the set of users and are unaffected by row order or duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    min_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    xxhash64,
)

from clickrank.functions.epoch import utc_date
from clickrank.functions.sketches import frequent_items_sketch, merge_frequent_items
from clickrank.operators.hits import filter_not_null
from clickrank.operators.ranking import DEFAULT_N, top_n
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    WINDOW_END,
    SlidingWindow,
    explode_spans,
)

# Counts are exact up to 2 ** 13 users; beyond that the standard error is 1.1% and a sketch stays under 128 KB.
VIEWER_SKETCH_PRECISION = 13

_OVERSAMPLING_FACTOR = 5


def estimate_leaderboard(
    events: DataFrame,
    key: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    error: float = 0.005,
) -> DataFrame:
    """Estimate the top ``n`` keys per window.

    The error in ``est_cnt`` is at most ``error`` times the window's exact ``event_cnt``. If traffic is too uniform
    for the sketch to identify ``n`` frequent keys, any other key satisfies the error bound. The remaining ranks are
    then filled with keys sampled by minimum hash, each with a count of one.
    """
    seeds = range(n + _OVERSAMPLING_FACTOR)
    sample_cols = [f"sample_{seed}" for seed in seeds]
    spans = events.groupBy(*window.span()).agg(
        count("*").alias("event_cnt"),
        frequent_items_sketch(col(key), error / 2).alias("sketch"),
        *(
            min_by(key, xxhash64(lit(seed), key)).alias(name)
            for seed, name in zip(seeds, sample_cols)
        ),
    )
    fallback_items = (
        struct(
            min_by(name, xxhash64(lit(seed), name)).alias("item"),
            lit(1).cast("bigint").alias("count"),
        )
        for seed, name in zip(seeds, sample_cols)
    )
    candidates = concat(
        merge_frequent_items(col("sketch"), n, error / 2), array(*fallback_items)
    )
    estimates = (
        explode_spans(spans, window)
        .groupBy(WINDOW_END)
        .agg(F.sum("event_cnt").alias("event_cnt"), candidates.alias("candidates"))
        .select(WINDOW_END, "event_cnt", inline("candidates").alias(key, "est_cnt"))
        .groupBy(WINDOW_END, key)
        .agg(F.max("est_cnt").alias("est_cnt"), F.max("event_cnt").alias("event_cnt"))
    )
    return top_n(estimates, [WINDOW_END], key, n, score="est_cnt")


def estimate_distinct_viewers(
    views: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the exact ``view_cnt`` and approximate distinct viewer count per window, excluding anonymous views."""
    spans = (
        filter_not_null(views, "user_id")
        .groupBy(*window.span())
        .agg(
            count("*").alias("view_cnt"),
            theta_sketch_agg("user_id", VIEWER_SKETCH_PRECISION).alias("audience"),
        )
    )
    viewer_estimate = theta_sketch_estimate(
        theta_union_agg("audience", VIEWER_SKETCH_PRECISION)
    )
    return (
        explode_spans(spans, window)
        .groupBy(WINDOW_END)
        .agg(
            F.sum("view_cnt").alias("view_cnt"), viewer_estimate.alias("est_viewer_cnt")
        )
    )


def build_daily_viewer_sketches(views: DataFrame) -> DataFrame:
    """Build a mergeable viewer sketch (``audience``) per ``category_id`` and UTC ``event_date``."""
    return (
        filter_not_null(views, "user_id", "category_id")
        .groupBy("category_id", utc_date(unix_millis("ts")).alias("event_date"))
        .agg(theta_sketch_agg("user_id", VIEWER_SKETCH_PRECISION).alias("audience"))
    )


def estimate_category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per category.

    Takes the output of ``build_daily_viewer_sketches``, with any number of sketches per category and date.
    """
    merged_sketch = theta_union_agg("audience", VIEWER_SKETCH_PRECISION)
    cumulative_window = Window.partitionBy("category_id").orderBy("event_date")
    return (
        daily_sketches.groupBy("category_id", "event_date")
        .agg(merged_sketch.alias("audience"))
        .select(
            "category_id",
            "event_date",
            theta_sketch_estimate("audience").alias("est_day_viewers"),
            theta_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
                "est_total_viewers"
            ),
        )
    )
