"""Tests for the streaming state that monitoring jobs persist across runs."""

from clickrank.functions.epoch import MINUTE
from clickrank.jobs.monitors import (
    alert_on_floods,
    list_frequent_pages,
    match_purchases,
    track_sessions,
)
from clickrank.streaming.job import RUN_TO_END
from tests.support import (
    make_event,
    delete_last_commit,
    write_parquet_file,
    epoch_ms_at,
    make_request,
    collect_sorted,
)


def test_request_flood_spanning_runs_raises_one_alert(spark, inbox, output):
    write_parquet_file(
        inbox,
        "access_events",
        [make_request("/", 0), make_request("/", 59, None), make_request("/", 60)],
    )
    assert collect_sorted(alert_on_floods(spark, inbox, output, threshold=3)) == []
    write_parquet_file(
        inbox, "access_events", [make_request("/", 30, "POST"), make_request("/", 120)]
    )
    alert_on_floods(spark, inbox, output, threshold=3)
    delete_last_commit(output, "alerts")
    alerts = alert_on_floods(spark, inbox, output, threshold=3, options=RUN_TO_END)
    assert collect_sorted(alerts) == [("192.0.2.1", "/", epoch_ms_at(0), 3, 1)]


def test_session_continues_across_runs_when_inactivity_equals_session_gap(
    spark, inbox, output
):
    write_parquet_file(
        inbox,
        "access_events",
        [
            make_request("/b", 0),
            make_request("/a", 0),
            make_request("/x", 1800, "POST"),
        ],
    )
    assert collect_sorted(track_sessions(spark, inbox, output)) == []
    write_parquet_file(
        inbox, "access_events", [make_request("/c", 1800), make_request("/d", 3601)]
    )
    assert [
        row[1:]
        for row in collect_sorted(
            track_sessions(spark, inbox, output, options=RUN_TO_END)
        )
    ] == [
        (epoch_ms_at(0), epoch_ms_at(1800), 3, "/a", "/c"),
        (epoch_ms_at(3601), epoch_ms_at(3601), 1, "/d", "/d"),
    ]


def test_purchases_match_views_across_runs_and_expired_views_are_evicted(
    spark, inbox, output
):
    write_parquet_file(
        inbox,
        "behavior_events",
        [
            make_event(1, 99),
            make_event(1, 100),
            make_event(1, 3700, "buy"),
            make_event(2, 3700, "buy"),
        ],
    )
    match_purchases(spark, inbox, output, delay=MINUTE)
    second_batch = [
        make_event(1, 3650),
        make_event(1, 3650),
        make_event(1, 3701),
        make_event(1, 3700, "buy"),
        make_event(1, 3660, user=2),
    ]
    write_parquet_file(
        inbox, "behavior_events", [*second_batch, make_event(3, 4 * 3600, "cart")]
    )
    matches = match_purchases(spark, inbox, output, delay=MINUTE)
    assert collect_sorted(matches) == [
        (1, 1, epoch_ms_at(3700), 2, epoch_ms_at(3650)),
        (1, 2, epoch_ms_at(3700), 0, None),
    ]
    assert (
        spark.read.format("statestore").load(f"{output}/progress/purchases").isEmpty()
    )


def test_finds_frequent_pages_when_url_cardinality_exceeds_state_capacity(
    spark, inbox, output
):
    def make_batch(batch_id):
        rare_requests = [
            make_request(f"/rare/{batch_id}/{page}", 0) for page in range(14_000)
        ]
        return (
            rare_requests
            + [make_request("/hot", 1)] * 780
            + [make_request("/one-percent", 2)] * 150
            + [make_request("/less", 3)] * 70
        )

    write_parquet_file(inbox, "access_events", make_batch(0))
    list_frequent_pages(spark, inbox, output)
    [state_row] = (
        spark.read.format("statestore")
        .load(f"{output}/progress/frequent_pages")
        .collect()
    )
    assert len(state_row.value[0]) < 50_000

    write_parquet_file(inbox, "access_events", make_batch(1)[::-1])
    pages = list_frequent_pages(spark, inbox, output, options=RUN_TO_END)
    assert collect_sorted(pages, "url", "hour_request_cnt") == [
        ("/hot", 30_000),
        ("/one-percent", 30_000),
    ]
    estimates = dict(collect_sorted(pages, "url", "est_cnt"))
    assert (
        0 <= estimates["/hot"] - 1560 <= 150
        and 0 <= estimates["/one-percent"] - 300 <= 150
    )


def test_purchase_matching_buffers_views_in_few_state_rows(spark, inbox, output):
    write_parquet_file(
        inbox,
        "behavior_events",
        [make_event(1, seconds, user=seconds % 100) for seconds in range(1000)],
    )
    match_purchases(spark, inbox, output)
    assert (
        spark.read.format("statestore").load(f"{output}/progress/purchases").count()
        == 2
    )
    write_parquet_file(
        inbox,
        "behavior_events",
        [make_event(1, 4100, "buy", user=user) for user in (0, 100)],
    )
    matches = match_purchases(spark, inbox, output, options=RUN_TO_END)
    assert collect_sorted(matches) == [
        (0, 1, epoch_ms_at(4100), 5, epoch_ms_at(900)),
        (100, 1, epoch_ms_at(4100), 0, None),
    ]
