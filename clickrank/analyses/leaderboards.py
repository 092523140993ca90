"""Leaderboard variants with alternative metrics, groupings, filters and multiple window configurations."""

import math
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_millis

from clickrank.functions.epoch import HOUR, to_millis, period_number, period_start_ms
from clickrank.functions.urls import site_section, url_path
from clickrank.operators.hits import filter_not_null
from clickrank.operators.joins import join_lookup
from clickrank.operators.ranking import DEFAULT_N, leaderboard, rank_runs
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_runs,
    distinct_spans,
    merge_spans,
    sum_by_window,
)


def build_multi_window_leaderboards(
    events: DataFrame, key: str, n_by_window: Mapping[SlidingWindow, int]
) -> DataFrame:
    """Build one leaderboard per window configuration in a single pass over ``events``.

    Events are pre-aggregated into panes whose length is the greatest common divisor of all window sizes and slides.
    Each leaderboard is labelled with its ``size_ms`` and ``slide_ms``.
    """
    durations_ms = (
        to_millis(duration)
        for window in n_by_window
        for duration in (window.size, window.slide)
    )
    pane_start_ms = period_start_ms(
        unix_millis("ts"), timedelta(milliseconds=math.gcd(*durations_ms))
    )
    pane_counts = (
        events.groupBy(key, pane_start_ms.alias("pane_ms"))
        .agg(count("*").alias("cnt"))
        .repartition(key)
    )

    def build_leaderboard(window: SlidingWindow, n: int) -> DataFrame:
        spans = pane_counts.groupBy(key, *window.span(col("pane_ms"))).agg(
            F.sum("cnt").alias("cnt")
        )
        runs = spans if window.overlap == 1 else merge_spans(spans, [key])
        return rank_runs(runs, key, window, n).select(
            lit(to_millis(window.size)).cast("bigint").alias("size_ms"),
            lit(to_millis(window.slide)).cast("bigint").alias("slide_ms"),
            "*",
        )

    return reduce(
        DataFrame.unionByName,
        (build_leaderboard(window, n) for window, n in n_by_window.items()),
    )


def build_multi_feed_leaderboard(
    feeds: Mapping[str, DataFrame],
    key: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Build one leaderboard across all ``feeds``, with ``cnt`` broken down by feed in ``<feed>_cnt`` columns."""
    feed_counts = {f"{name}_cnt": count_if(col("feed") == name) for name in feeds}
    labelled_feeds = (
        events.select(key, "ts", lit(name).alias("feed"))
        for name, events in feeds.items()
    )
    spans = (
        reduce(DataFrame.unionByName, labelled_feeds)
        .groupBy(key, *window.span())
        .agg(
            count("*").alias("cnt"),
            *(count_expr.alias(name) for name, count_expr in feed_counts.items()),
        )
    )
    rankings = rank_runs(
        merge_spans(spans, [key], ["cnt", *feed_counts]), key, window, n
    )
    return rankings.select(WINDOW_END, key, "cnt", "row_num", *feed_counts)


def rank_items_by_viewers(
    views: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Rank items by exact distinct viewer count (``viewer_cnt``), which page reloads cannot inflate."""
    spans = distinct_spans(views, ["item_id"], "user_id", window)
    rankings = rank_runs(merge_spans(spans, ["item_id"]), "item_id", window, n)
    return rankings.withColumnRenamed("cnt", "viewer_cnt")


def drop_heavy_user_hours(views: DataFrame, max_views: int = 40) -> DataFrame:
    """Drop all of a user's views in any clock hour where they exceed ``max_views``. Anonymous views are kept."""
    views_with_hour = views.withColumn("hour", period_number(unix_millis("ts"), HOUR))
    over_limit = (
        filter_not_null(views_with_hour, "user_id")
        .groupBy("user_id", "hour")
        .count()
        .filter(col("count") > max_views)
    )
    return join_lookup(
        views_with_hour, over_limit.drop("count"), ["user_id", "hour"], "left_anti"
    ).drop("hour")


def build_category_leaderboard(
    views: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Return the ``n`` most viewed categories per window, each with its most viewed item."""
    views = filter_not_null(views, "category_id")
    top_items = leaderboard(views, "item_id", window, 1, within=["category_id"]).select(
        WINDOW_END,
        "category_id",
        col("item_id").alias("lead_item_id"),
        col("cnt").alias("lead_item_cnt"),
    )
    return leaderboard(views, "category_id", window, n).join(
        top_items, [WINDOW_END, "category_id"]
    )


def rank_paths_by_section(
    requests: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Rank URL paths by request count within each site section, ignoring query strings."""
    requests_with_path = requests.withColumn("url_path", url_path(col("url")))
    runs = count_runs(requests_with_path, ["url_path"], window)
    runs_with_section = runs.select(
        site_section(col("url_path")).alias("site_section"), "*"
    )
    return rank_runs(runs_with_section, "url_path", window, n, within=["site_section"])


def summarize_traffic(
    views: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Count views, distinct viewers and distinct items per window, with the top ``n`` items' share of views."""
    runs = count_runs(views, ["item_id"], window)
    totals = sum_by_window(
        runs.withColumn("item_cnt", lit(1)), ["cnt", "item_cnt"], window
    )
    viewer_counts = sum_by_window(
        distinct_spans(views, [], "user_id", window), ["cnt"], window
    )
    top_item_counts = rank_runs(runs, "item_id", window, n).select(
        WINDOW_END, col("cnt").alias("top_cnt")
    )
    return (
        totals.unionByName(
            viewer_counts.withColumnRenamed("cnt", "viewer_cnt"),
            allowMissingColumns=True,
        )
        .unionByName(top_item_counts, allowMissingColumns=True)
        .groupBy(WINDOW_END)
        .agg(
            F.sum("cnt").alias("view_cnt"),
            coalesce(F.sum("viewer_cnt"), lit(0)).alias("viewer_cnt"),
            F.sum("item_cnt").alias("item_cnt"),
            (F.sum("top_cnt") / F.sum("cnt")).alias("top_share"),
        )
    )
