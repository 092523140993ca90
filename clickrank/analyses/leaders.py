"""Leaderboards enriched with additional metrics for the top-ranked keys.

The leaderboard is computed first, so the extra metrics are aggregated only for keys ranked in at least one window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from clickrank.functions.epoch import to_millis
from clickrank.functions.urls import ITEM_PAGE_PREFIX, item_page_path, url_path
from clickrank.operators.hits import BUY, CART, ITEM_VIEWS, filter_not_null
from clickrank.operators.joins import join_materialized_lookup
from clickrank.operators.ranking import DEFAULT_N, leaderboard
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_distinct_spans,
    merge_spans,
    explode_spans,
)
from clickrank.storage.workspace import materialize


def rank_ips_by_requests(
    requests: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Rank IP addresses by request count across all HTTP methods, adding their distinct URL count as ``url_cnt``."""
    requests = filter_not_null(requests, "ip", "ts")
    rankings = materialize(leaderboard(requests, "ip", window, n))
    url_counts = _count_top_key_activity(rankings, requests, "ip", "url", window)
    return rankings.join(url_counts, [WINDOW_END, "ip"]).select(
        WINDOW_END, "ip", "cnt", col("member_cnt").alias("url_cnt"), "row_num"
    )


def count_sales_after_ranking(
    events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Return the item leaderboard with cart, purchase and buyer counts for one window length after each window ends."""
    rankings = materialize(leaderboard(ITEM_VIEWS.of(events), "item_id", window, n))
    # Shift timestamps back by one window size so that events following a window are assigned to it.
    shifted_sales = (
        filter_not_null(events, "ts")
        .filter(col("behavior").isin(CART, BUY))
        .withColumn("ts", timestamp_millis(unix_millis("ts") - to_millis(window.size)))
    )
    is_buy = col("behavior") == BUY
    sales_counts = (
        _count_top_key_activity(
            rankings, shifted_sales, "item_id", "user_id", window, by=["behavior"]
        )
        .groupBy(WINDOW_END, "item_id")
        .agg(
            F.sum(when(~is_buy, col("event_cnt"))).alias("cart_cnt"),
            F.sum(when(is_buy, col("event_cnt"))).alias("buy_cnt"),
            F.sum(when(is_buy, col("member_cnt"))).alias("buyer_cnt"),
        )
    )
    return rankings.join(sales_counts, [WINDOW_END, "item_id"], "left").fillna(
        0, ["cart_cnt", "buy_cnt", "buyer_cnt"]
    )


def count_top_item_page_requests(
    views: DataFrame,
    requests: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Return the item leaderboard with request and distinct IP counts for each item's page in the same window."""
    rankings = materialize(leaderboard(views, "item_id", window, n)).withColumn(
        "page", item_page_path(col("item_id"))
    )
    item_requests = requests.filter(col("url").startswith(ITEM_PAGE_PREFIX)).withColumn(
        "page", url_path(col("url"))
    )
    page_traffic = _count_top_key_activity(
        rankings, item_requests, "page", "ip", window
    )
    return rankings.join(page_traffic, [WINDOW_END, "page"], "left").select(
        WINDOW_END,
        "item_id",
        "cnt",
        "row_num",
        coalesce("event_cnt", lit(0)).alias("request_cnt"),
        coalesce("member_cnt", lit(0)).alias("address_cnt"),
    )


def _count_top_key_activity(
    rankings: DataFrame,
    events: DataFrame,
    key: str,
    distinct_col: str,
    window: SlidingWindow,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count events (``event_cnt``) and distinct ``distinct_col`` values (``member_cnt``) per window and ranked key.

    ``rankings`` must already be materialized.
    """
    group_cols = [key, *by]
    top_key_events = join_materialized_lookup(
        events, rankings.select(key), [key], "left_semi"
    )
    runs = merge_spans(
        count_distinct_spans(top_key_events, group_cols, distinct_col, window),
        group_cols,
        ["cnt", "distinct_cnt"],
    )
    return explode_spans(runs, window).withColumnsRenamed(
        {"cnt": "event_cnt", "distinct_cnt": "member_cnt"}
    )
