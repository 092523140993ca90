"""Sketches stay within their error bounds on the shop dataset and on input that exceeds their capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from clickrank.analyses.estimates import estimate_leaderboard, estimate_distinct_viewers
from clickrank.analyses.lateness import estimate_arrival_delays
from clickrank.jobs.reach import add_to_reach
from clickrank.plans import estimates
from clickrank.plans import sql_parts as sql
from clickrank.plans.event_streams import stream_approx_frequent_pages
from tests.support import (
    START_S,
    make_event,
    expected_counts,
    make_df,
    epoch_ms_at,
    connect_duckdb,
    collect_sorted,
)


@pytest.fixture(params=["shop_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def group_by_window(rows):
    groups = defaultdict(dict)
    for key, window, value in rows:
        groups[window][key] = value
    return groups


def assert_approx_leaderboard(leaderboard_rows, counts):
    entries_by_window = defaultdict(list)
    for end, item, estimate, total, rank in leaderboard_rows:
        entries_by_window[end].append((rank, -estimate, item, total))
    assert entries_by_window.keys() == group_by_window(counts).keys()
    for end, exact_counts in group_by_window(counts).items():
        entries, total = sorted(entries_by_window[end]), sum(exact_counts.values())
        items = {item for _, _, item, _ in entries}
        assert [entry[0] for entry in entries] == list(
            range(1, len(items) + 1)
        ) and len(items) == min(5, len(exact_counts))
        assert entries == sorted(entries, key=lambda entry: entry[1:])
        assert all(
            views == total and abs(exact_counts[item] + neg_estimate) <= total / 200
            for _, neg_estimate, item, views in entries
        )
        max_unranked_count = max(
            (count for item, count in exact_counts.items() if item not in items),
            default=0,
        )
        assert (
            max_unranked_count - min(exact_counts[item] for item in items)
            <= total / 100
        )


def test_estimated_top_items(spark, data):
    counts = (
        connect_duckdb(data)
        .sql(f"SELECT item_id, window_end_ms, cnt FROM {sql.ITEM_COUNTS}")
        .fetchall()
    )
    assert_approx_leaderboard(
        collect_sorted(estimates.approx_top_items(spark, data)), counts
    )


def test_returns_five_items_even_without_heavy_hitters(spark):
    rng = random.Random(3)
    uniform_hits = [(item, rng.randrange(900)) for item in range(20_000)]
    skewed_hits = [
        (int(rng.paretovariate(0.3)) % 10**9, 4000 + rng.randrange(900))
        for _ in range(30_000)
    ]
    hits = uniform_hits + skewed_hits + [(-1, 10)] * 900
    views_df = make_df(
        spark, "behavior_events", [make_event(*hit) for hit in hits]
    ).repartition(5)
    leaderboard_rows = collect_sorted(estimate_leaderboard(views_df, "item_id"))
    assert_approx_leaderboard(leaderboard_rows, expected_counts(hits))
    assert any(estimate == 1 for _, _, estimate, _, _ in leaderboard_rows)


def test_distinct_counts_are_exact_at_low_cardinality(spark, data):
    connection = connect_duckdb(data)
    user_views_sql = f"(SELECT * FROM {sql.VIEWS} WHERE user_id IS NOT NULL)"
    viewers_sql = f"SELECT window_end_ms, count(*), count(DISTINCT user_id) FROM {sql.assign_windows(user_views_sql)} GROUP BY 1"
    assert collect_sorted(estimates.approx_window_viewers(spark, data)) == sorted(
        connection.sql(viewers_sql).fetchall()
    )
    reach_sql = f"""
        SELECT DISTINCT category_id, day, count(DISTINCT user_id) OVER (PARTITION BY category_id, day),
               count(DISTINCT user_id) OVER (PARTITION BY category_id ORDER BY day)
        FROM (SELECT *, {sql.date_of("ts_ms")} AS day FROM {user_views_sql} WHERE category_id IS NOT NULL)"""
    assert collect_sorted(estimates.approx_category_reach(spark, data)) == sorted(
        connection.sql(reach_sql).fetchall()
    )


def make_user_views_df(spark, start_user_id, end_user_id, seconds):
    return spark.range(start_user_id, end_user_id).select(
        col("id").alias("user_id"),
        lit(1).alias("item_id"),
        lit(7).alias("category_id"),
        lit("pv").alias("behavior"),
        timestamp_seconds(lit(START_S + seconds)).alias("ts"),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    views_df = make_user_views_df(spark, 0, 100_000, 0).union(
        make_user_views_df(spark, 50_000, 200_000, 300)
    )
    estimated = dict(
        collect_sorted(
            estimate_distinct_viewers(views_df), "window_end_ms", "est_viewer_cnt"
        )
    )
    assert [estimated[epoch_ms_at(end)] for end in (300, 600, 3900)] == pytest.approx(
        [100_000, 200_000, 150_000], rel=0.05
    )
    with_duplicates_df = estimate_distinct_viewers(
        views_df.union(views_df.limit(70_000)).repartition(5)
    )
    assert (
        dict(collect_sorted(with_duplicates_df, "window_end_ms", "est_viewer_cnt"))
        == estimated
    )


def test_reach_accumulates_from_stored_sketches(spark, output):
    add_to_reach(make_user_views_df(spark, 0, 60_000, 0), output)
    reach_df = add_to_reach(
        make_user_views_df(spark, 40_000, 100_000, 0).union(
            make_user_views_df(spark, 50_000, 200_000, 86_400)
        ),
        output,
    )
    first_day, second_day = (row[2:] for row in collect_sorted(reach_df))
    assert first_day + second_day == pytest.approx(
        (100_000, 100_000, 150_000, 200_000), rel=0.05
    )


def assert_percentiles(row, delays):
    count, *percentiles, max_delay = row
    assert (count, max_delay) == (len(delays), delays[-1])
    for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
        lower_rank = bisect_left(delays, value)
        upper_rank = bisect_right(delays, value)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (quantile + 0.005) * count + 1
            and upper_rank >= (quantile - 0.005) * count - 1
        )


def test_arrival_delay_percentiles(spark, data):
    connection, expected = connect_duckdb(data), {}
    for feed, events_sql in {"behavior": sql.BEHAVIOR, "access": sql.ACCESS}.items():
        hour_sql = sql.floor_to("arrived_ms", sql.ONE_HOUR_MS)
        delays_sql = f"SELECT {hour_sql}, list_sort(list(arrived_ms - ts_ms)) FROM {events_sql} WHERE ts IS NOT NULL GROUP BY 1"
        expected |= {
            (feed, start): delays
            for start, delays in connection.sql(delays_sql).fetchall()
        }
    rows = collect_sorted(estimates.approx_arrival_delays(spark, data))
    assert [row[:2] for row in rows] == sorted(expected)
    for row in rows:
        assert_percentiles(row[2:], expected[row[:2]])


def test_percentiles_for_high_volume_hour(spark):
    events_df = spark.range(-500, 200_000).selectExpr(
        "timestamp_millis(-id) AS ts", "timestamp_millis(0) AS arrived_at"
    )
    [row] = collect_sorted(estimate_arrival_delays({"busy": events_df}))
    assert_percentiles(row[2:], range(-500, 200_000))


def test_frequent_pages_per_hour(spark, data):
    hourly_sql = f"SELECT url, {sql.floor_to('ts_ms', sql.ONE_HOUR_MS)}, count(*) FROM {sql.REQUESTS} GROUP BY ALL"
    exact_counts = group_by_window(connect_duckdb(data).sql(hourly_sql).fetchall())
    estimated = group_by_window(
        (url, hour, rest)
        for hour, url, *rest in collect_sorted(
            stream_approx_frequent_pages(spark, data)
        )
    )
    assert estimated.keys() <= exact_counts.keys()
    for hour, counts in exact_counts.items():
        total = sum(counts.values())
        assert {
            url for url, count in counts.items() if 100 * count >= total
        } <= estimated[hour].keys()
        for url, (estimate, request_count) in estimated[hour].items():
            assert request_count == total and 200 * counts[url] >= total >= 200 * abs(
                estimate - counts[url]
            )
