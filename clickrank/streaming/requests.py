"""Stateful aggregations over a watermarked stream of web requests. Each row is emitted once, when it is final."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    isnotnull,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    window,
)

from clickrank.functions.epoch import HOUR, MINUTE, format_interval
from clickrank.functions.sketches import frequent_items
from clickrank.operators.hits import PAGE_REQUESTS
from clickrank.streaming.windows import filter_after_watermark


def flood_alerts(requests: DataFrame, threshold: int = 20) -> DataFrame:
    """Return each IP address, URL and one-minute tumbling window with at least ``threshold`` requests of any method."""
    return (
        filter_after_watermark(requests, isnotnull("ip") & isnotnull("url"))
        .groupBy(window("ts", format_interval(MINUTE)), "ip", "url")
        .agg(
            count("*").alias("cnt"),
            count_if(col("http_method") == PAGE_REQUESTS.value).alias("get_cnt"),
        )
        .filter(col("cnt") >= threshold)
        .select(
            "ip",
            "url",
            unix_millis("window.start").alias("minute_start_ms"),
            "cnt",
            "get_cnt",
        )
    )


def visitor_sessions(requests: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize page requests by IP address, with entry and exit URLs. Inactivity longer than ``gap`` ends a session.

    An open session uses one state row regardless of its duration. Timestamp ties are broken by URL.
    """
    page_view = struct(unix_micros("ts").alias("time_us"), "url")
    return (
        filter_after_watermark(requests, PAGE_REQUESTS.condition() & isnotnull("ip"))
        .groupBy(session_window("ts", format_interval(gap)), "ip")
        .agg(
            count("*").alias("request_cnt"),
            F.min(page_view).alias("entry"),
            F.max(page_view).alias("exit"),
        )
        .select(
            "ip",
            unix_millis(timestamp_micros("entry.time_us")).alias("start_ms"),
            unix_millis(timestamp_micros("exit.time_us")).alias("end_ms"),
            "request_cnt",
            col("entry.url").alias("entry_url"),
            col("exit.url").alias("exit_url"),
        )
    )


def frequent_pages(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the URLs with at least ``min_share`` of an hourly window's requests, using one fixed-size sketch per hour.

    ``est_cnt`` never underestimates, so there are no false negatives. It overestimates by less than ``min_share / 2``
    of the hour's requests, so no URL with a share below ``min_share / 2`` is returned.
    """
    heavy_hitters = frequent_items(
        col("url"), limit=math.ceil(2 / min_share), error=min_share / 2
    )
    return (
        filter_after_watermark(requests, PAGE_REQUESTS.condition())
        .groupBy(window("ts", format_interval(HOUR)))
        .agg(heavy_hitters.alias("leaders"), count("*").alias("hour_request_cnt"))
        .select(
            unix_millis("window.start").alias("hour_start_ms"),
            inline("leaders").alias("url", "est_cnt"),
            "hour_request_cnt",
        )
        .filter(col("est_cnt") / col("hour_request_cnt") >= min_share)
    )
