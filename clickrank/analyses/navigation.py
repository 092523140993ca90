"""Analyses of page transitions and of accounts linked by shared IP addresses."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    row_number,
    unix_micros,
)

from clickrank.functions.epoch import MINUTE, floor_div, to_millis
from clickrank.operators.graphs import connected_components, page_rank
from clickrank.operators.hits import filter_not_null
from clickrank.operators.joins import join_lookup
from clickrank.operators.ordered import pair_consecutive_values
from clickrank.operators.ranking import DEFAULT_N, top_n

# Placeholder ``user_id`` values for unauthenticated requests.
ANONYMOUS_USER_IDS = ("", "-")

_CHUNK_MICROSECONDS = 10_000_000


def count_page_transitions(
    requests: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count page transitions from ``url`` to ``next_url``.

    A transition is a pair of consecutive requests from one IP address for different URLs, at most ``max_gap`` apart.
    Timestamp ties are broken by URL. Each IP's requests are sorted in ten-second chunks, which spreads crawler and
    proxy traffic across tasks to avoid skew.
    """
    timed_requests = filter_not_null(requests, "ip").withColumn(
        "time_us", unix_micros("ts")
    )
    gap_us = col("later.time_us") - col("earlier.time_us")
    return (
        pair_consecutive_values(
            timed_requests,
            ["ip"],
            ["time_us", "url"],
            chunk=floor_div(col("time_us"), _CHUNK_MICROSECONDS),
        )
        .filter(
            (col("earlier.url") != col("later.url"))
            & (gap_us <= 1000 * to_millis(max_gap))
        )
        .groupBy(col("earlier.url").alias("url"), col("later.url").alias("next_url"))
        .agg(count("*").alias("cnt"))
    )


def rank_next_pages(requests: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Return each page's top ``n`` next pages, with their share of its outgoing transitions as ``move_share``."""
    transitions = count_page_transitions(requests)
    totals = transitions.groupBy("url").agg(F.sum("cnt").alias("move_cnt"))
    return (
        top_n(transitions, ["url"], "next_url", n)
        .join(totals, "url")
        .select(
            "url",
            "next_url",
            "cnt",
            (col("cnt") / col("move_cnt")).alias("move_share"),
            "row_num",
        )
    )


def compute_page_ranks(
    requests: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each requested ``url`` in the page transition graph, excluding reloads."""
    nodes = filter_not_null(requests, "ip").select(col("url").alias("node")).distinct()
    edges = count_page_transitions(requests).toDF("source", "target", "weight")
    return page_rank(nodes, edges, damping, tolerance).withColumnRenamed("node", "url")


def group_accounts_by_shared_ip(
    requests: DataFrame, max_accounts: int = 20
) -> DataFrame:
    """Group accounts into connected components linked by shared IP addresses.

    Each account is returned with its component's minimum ``user_id`` and size. An IP with more than ``max_accounts``
    accounts is treated as a proxy and creates no links.
    """
    authenticated_requests = requests.filter(~col("user_id").isin(*ANONYMOUS_USER_IDS))
    ip_window = Window.partitionBy("ip").orderBy("user_id")
    edges = (
        filter_not_null(authenticated_requests, "ip")
        .select("ip", "user_id")
        .distinct()
        # max_accounts + 1 rows are enough to detect a proxy, so avoid shuffling its remaining accounts.
        .withColumn("position", row_number().over(ip_window))
        .filter(col("position") <= max_accounts + 1)
        .select(
            col("user_id").alias("source"),
            first("user_id").over(ip_window).alias("target"),
            count("*").over(Window.partitionBy("ip")).alias("account_cnt"),
        )
        .filter(col("account_cnt") <= max_accounts)
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    group_stats = components.groupBy("component").agg(
        F.min("user_id").alias("lead_user_id"), count("*").alias("account_cnt")
    )
    return (
        authenticated_requests.select("user_id")
        .distinct()
        .join(join_lookup(components, group_stats, ["component"]), "user_id", "left")
        .select(
            "user_id",
            coalesce("lead_user_id", "user_id").alias("lead_user_id"),
            coalesce("account_cnt", lit(1)).alias("account_cnt"),
        )
    )
