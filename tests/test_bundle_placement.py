"""All windows of a bundle share one state partition, and counts are independent of the partitioning."""

import pytest

from clickrank.jobs.leaderboards import rank_page_events
from clickrank.streaming.job import RUN_TO_END
from tests.support import (
    expected_leaderboard,
    write_parquet_file,
    epoch_ms_at,
    make_request,
    collect_sorted,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STRICT_DISTRIBUTION_KEY = "spark.sql.streaming.statefulOperator.useStrictDistribution"


def test_bundle_windows_are_colocated_and_hot_url_spans_partitions(
    spark, inbox, output
):
    write_parquet_file(
        inbox,
        "access_events",
        [make_request("/hot", seconds) for seconds in range(0, 3000, 100)],
    )
    rank_page_events(spark, inbox, output)
    state_df = spark.read.format("statestore").load(f"{output}/progress/ranking")
    assignments = set(collect_sorted(state_df, "key.last_window", "partition_id"))
    assert (
        len(assignments) == len({last_window for last_window, _ in assignments}) == 10
    )
    assert len({partition for _, partition in assignments}) > 1


@pytest.mark.parametrize(
    "first_settings", [{SHUFFLE_PARTITIONS_KEY: 3}, {STRICT_DISTRIBUTION_KEY: True}]
)
def test_redelivered_events_count_in_open_windows_after_config_change(
    spark, inbox, output, first_settings
):
    first_session = spark.newSession()
    for name, value in first_settings.items():
        first_session.conf.set(name, value)
    hits = [("/a", 0), ("/a", 1), ("/b", 2), ("/b", 300), ("/c", 700)]
    for is_last, session in [(False, first_session), (True, spark)]:
        write_parquet_file(inbox, "access_events", [make_request(*hit) for hit in hits])
        leaderboard_df = rank_page_events(
            session, inbox, output, options=RUN_TO_END.ending_if(is_last)
        )
    expected = [
        (end, url, cnt if end <= epoch_ms_at(600) else 2 * cnt, rank)
        for end, url, cnt, rank in expected_leaderboard(hits)
    ]
    assert collect_sorted(leaderboard_df) == expected


def test_edge_case_urls_and_duplicates_count_but_invalid_requests_only_advance_watermark(
    spark, inbox, output
):
    hits = [
        ("", 0),
        ("/A", 299),
        ("/a", 300),
        ("/a", 300),
        ("/é", 900),
        ("/é", 900),
        ("/" * 50_000, 5),
    ]
    invalid_requests = [
        make_request(None, 5),
        make_request("/a", None),
        make_request("/a", 5, "get"),
        make_request(None, 1560, None),
    ]
    write_parquet_file(inbox, "access_events", [])
    for _ in range(2):
        write_parquet_file(
            inbox,
            "access_events",
            [make_request(*hit) for hit in hits] + invalid_requests,
        )
    closed_window_rows = [
        row for row in expected_leaderboard(2 * hits) if row[0] <= epoch_ms_at(1500)
    ]
    assert collect_sorted(rank_page_events(spark, inbox, output)) == closed_window_rows
