"""Tests for window finalization, late event handling, and restart and crash recovery in the leaderboard jobs."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickrank import OnMalformed, SlidingWindow, StreamOptions
from clickrank.functions.epoch import HOUR, MINUTE, SECOND
from clickrank.jobs import leaderboards
from clickrank.jobs.leaderboards import (
    count_item_events,
    rank_item_events,
    rank_logged_items,
    rank_logged_pages,
    rank_topic_items,
    report_top_items,
)
from clickrank.jobs.live import keep_item_leaderboard
from clickrank.plans.event_streams import top_items_restart
from clickrank.streaming.job import RUN_TO_END, UNLIMITED_DELAY
from tests.support import (
    SAMPLE,
    SAMPLE_VIEWS,
    make_event,
    expected_leaderboard,
    expected_counts,
    delete_last_commit,
    write_parquet_file,
    write_log_file,
    line,
    epoch_ms_at,
    collect_sorted,
    running,
    wait_for_path,
    window_ends,
)


def write_events(inbox, *events):
    write_parquet_file(
        inbox, "behavior_events", [make_event(*fields) for fields in events]
    )


def read_state_store(spark, output, query_name, operator_id=0):
    return spark.read.format("statestore").load(
        f"{output}/progress/{query_name}", operatorId=operator_id
    )


def test_purchase_event_closes_windows_and_evicts_their_state(spark, inbox, output):
    write_events(inbox, (1, 0), (None, 600, "buy"))
    assert collect_sorted(count_item_events(spark, inbox, output)) == [
        (1, epoch_ms_at(300), 1),
        (1, epoch_ms_at(600), 1),
    ]
    open_window_ends_df = read_state_store(spark, output, "counts").selectExpr(
        "unix_millis(key.window.end)"
    )
    assert collect_sorted(open_window_ends_df) == [
        (epoch_ms_at(end),) for end in range(900, 3601, 300)
    ]


def test_late_view_is_dropped_only_from_closed_windows(spark, inbox, output, caplog):
    write_events(inbox, (1, 0), (1, 700))
    count_item_events(spark, inbox, output)
    write_events(inbox, (9, 10), (8, -4000))
    counts = collect_sorted(count_item_events(spark, inbox, output, options=RUN_TO_END))
    assert counts == expected_counts([(1, 0), (1, 700)]) + [
        (9, epoch_ms_at(end), 1) for end in range(900, 3601, 300)
    ]
    assert "14 updates came after their window had closed" in caplog.text


@pytest.mark.parametrize("size, slide, period", [(1500, 600, 600), (700, 90, 270)])
def test_out_of_order_counts_in_unaligned_windows_match_brute_force(
    spark, inbox, output, size, slide, period
):
    rng = random.Random(size)
    window = SlidingWindow(size * SECOND, slide * SECOND)
    options = replace(RUN_TO_END, release_every=period * SECOND)
    expected, watermark = Counter(), 0
    for batch_index in range(3):
        views = [
            (rng.randrange(4), 900 * batch_index + rng.randrange(-1800, 900, 30))
            for _ in range(60)
        ]
        write_events(inbox, *views)
        counts_df = count_item_events(
            spark, inbox, output, window, MINUTE, options.ending_if(batch_index == 2)
        )
        for item, seconds in views:
            for end in window_ends(epoch_ms_at(seconds), size, slide):
                period_start = (end // 1000 - size) // period * period
                expected[item, end] += (
                    1000 * (period_start + period - slide + size) > watermark
                )
        watermark = max(watermark, *(epoch_ms_at(seconds - 60) for _, seconds in views))
    assert collect_sorted(counts_df) == sorted(
        (*key, count) for key, count in expected.items() if count
    )


@pytest.mark.parametrize("release_every", [None, 10 * MINUTE])
def test_output_is_exactly_once_after_crash_between_write_and_checkpoint_commit(
    spark, inbox, output, release_every
):
    options = replace(RUN_TO_END, release_every=release_every)
    write_events(inbox, *SAMPLE)
    first_run_rows = collect_sorted(
        rank_item_events(spark, inbox, output, options=options.ending_if(False))
    )
    assert first_run_rows and max(first_run_rows)[0] <= epoch_ms_at(600)

    delete_last_commit(output, "ranking")
    # A restart must not depend on input that has already been processed.
    (Path(inbox) / "000.parquet").write_bytes(b"")
    write_events(inbox, (103, 900), (103, 901))
    final_df = rank_item_events(spark, inbox, output, options=options)
    assert collect_sorted(final_df) == expected_leaderboard(
        [*SAMPLE_VIEWS, (103, 900), (103, 901)]
    )
    assert read_state_store(spark, output, "ranking").isEmpty()


def test_replay_restarts_with_some_windows_written_and_others_open(
    spark, tmp_path, monkeypatch
):
    views = [(1, seconds) for seconds in range(0, 7200, 600)]
    row_counts = []

    def spy_rank_item_events(*args, **kwargs):
        ranking_df = rank_item_events(*args, **kwargs)
        row_counts.append(ranking_df.count())
        return ranking_df

    monkeypatch.setattr(leaderboards, "rank_item_events", spy_rank_item_events)
    (tmp_path / "behavior_events.parquet").mkdir()
    write_events(tmp_path / "behavior_events.parquet", *views)
    assert collect_sorted(
        top_items_restart(spark, str(tmp_path))
    ) == expected_leaderboard(views)
    assert 0 < row_counts[0] < row_counts[1]


def test_end_of_input_closes_windows_without_new_data(spark, inbox, output):
    write_events(inbox, (1, 0))
    count_item_events(spark, inbox, output)
    assert collect_sorted(
        count_item_events(spark, inbox, output, options=RUN_TO_END)
    ) == expected_counts([(1, 0)])


def test_end_of_input_waits_for_all_micro_batches(spark, inbox, output):
    views = [(1, 9000), (2, 10), (1, 20)]
    for view in views:
        write_log_file(inbox, [line(*view)])
    window = SlidingWindow(25 * MINUTE, 10 * MINUTE)
    options = replace(RUN_TO_END, batch_limit=1, release_every=HOUR)
    ranking_df = rank_logged_items(
        spark, inbox, output, window, 1, UNLIMITED_DELAY, options=options
    )
    assert collect_sorted(
        ranking_df, "window_end_ms", "item_id", "cnt", "row_num"
    ) == expected_leaderboard(views, 1, 1500, 600)

    with pytest.raises(ValueError, match="has ended"):
        rank_logged_items(
            spark, inbox, output, window, options=options.ending_if(False)
        )
    with pytest.raises(ValueError, match="new output folder"):
        rank_logged_items(spark, inbox, output, options=options)


def test_page_watermark_lags_one_minute_and_advances_on_any_http_method(
    spark, inbox, output
):
    def make_log_line(time_of_day, method, url):
        return f"192.0.2.1 - - 26/11/2017:{time_of_day} +0000 {method} {url}"

    write_log_file(
        inbox,
        [
            make_log_line("01:00:00", "GET", "/b"),
            make_log_line("01:05:59", "POST", "/b"),
            "cut off",
        ],
    )
    assert collect_sorted(rank_logged_pages(spark, inbox, output)) == []
    write_log_file(
        inbox,
        [
            make_log_line("01:04:59", "GET", "/a"),
            make_log_line("01:06:00", "HEAD", "/b"),
        ],
    )
    assert collect_sorted(rank_logged_pages(spark, inbox, output)) == [
        (epoch_ms_at(300), "/a", 1, 1),
        (epoch_ms_at(300), "/b", 1, 2),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output}/quarantine"), "line", "reason"
    ) == [("cut off", "too_few_fields")]


def test_far_future_event_is_quarantined_without_closing_windows(spark, inbox, output):
    options = replace(RUN_TO_END, max_clock_lead=MINUTE)
    write_log_file(inbox, [line(1, 0), "1,666,7,pv,9999999999"])
    assert (
        collect_sorted(
            rank_logged_items(spark, inbox, output, options=options.ending_if(False))
        )
        == []
    )
    write_log_file(inbox, [line(1, 10)])
    rank_logged_items(spark, inbox, output, view="guarded_counts", options=options)
    assert collect_sorted(spark.sql("SELECT * FROM guarded_counts")) == expected_counts(
        [(1, 0), (1, 10)]
    )
    assert collect_sorted(spark.read.parquet(f"{output}/fast_clocks"), "item_id") == [
        (666,)
    ]


def test_strict_mode_fails_job_and_stops_all_queries(spark, inbox, output):
    write_log_file(inbox, [line(1, 0), "a line made up to be malformed"])
    with pytest.raises(StreamingQueryException, match="malformed log line"):
        rank_logged_items(
            spark, inbox, output, options=StreamOptions(on_malformed=OnMalformed.FAIL)
        )
    assert spark.streams.active == []


def test_log_files_are_ranked_in_sql_while_the_job_runs(spark, inbox, output):
    write_log_file(inbox, [line(1, 0), line(2, 300)])
    with running(
        spark, partial(rank_logged_items, spark, inbox, output, view="running_counts")
    ) as job:
        wait_for_path(Path(output, "counts", "version=1"), job)
        assert collect_sorted(
            spark.read.parquet(f"{output}/ranking"), "item_id", "window_end_ms"
        ) == [(1, epoch_ms_at(300))]
        assert collect_sorted(spark.sql("SELECT * FROM running_counts")) == [
            (1, epoch_ms_at(300), 1)
        ]
        assert not job.done()


def test_rejects_unsupported_options(spark, inbox, output):
    with pytest.raises(
        ValueError, match="does not support max_clock_lead or release_every"
    ):
        keep_item_leaderboard(
            spark,
            inbox,
            output,
            options=StreamOptions(release_every=HOUR, max_clock_lead=MINUTE),
        )


def test_long_running_job_publishes_as_files_arrive(spark, inbox, output, tmp_path):
    staging_dir = tmp_path / "delivery"
    staging_dir.mkdir()
    write_events(staging_dir, (1, 0), (2, 300))
    with running(spark, partial(rank_item_events, spark, inbox, output)) as job:
        staging_dir.rename(Path(inbox) / "delivery")
        wait_for_path(Path(output, "ranking", "version=1"), job)
    assert collect_sorted(job.result()) == [(epoch_ms_at(300), 1, 1, 1)]


def test_jobs_close_windows_with_no_data_batches_disabled_and_preserve_session_config(
    spark, inbox, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    original_conf = session.conf.getAll
    assert collect_sorted(count_item_events(session, inbox, output)) == []
    write_events(inbox, (1, 0))
    assert collect_sorted(
        count_item_events(session, inbox, output, options=RUN_TO_END)
    ) == expected_counts([(1, 0)])
    assert session.conf.getAll == original_conf


def test_thousands_of_items_use_two_state_rows_per_window(spark, inbox, output):
    views = [(item, item % 300) for item in range(3000)]
    write_events(inbox, *views)
    count_item_events(spark, inbox, output)
    assert read_state_store(spark, output, "counts").count() == 2 * 12
    assert collect_sorted(
        count_item_events(spark, inbox, output, options=RUN_TO_END)
    ) == expected_counts(views)


def test_late_duplicate_file_is_counted_again_only_in_open_windows(
    spark, inbox, output
):
    for is_last in (False, True):
        write_events(inbox, (1, 0), (1, 1), (2, 700, "buy"))
        counts_df = count_item_events(
            spark, inbox, output, options=RUN_TO_END.ending_if(is_last)
        )
    assert collect_sorted(counts_df) == [
        (1, epoch_ms_at(end), 2 if end < 700 else 4) for end in range(300, 3601, 300)
    ]


def test_restart_sums_item_views_from_packed_state_rows_across_runs(
    spark, inbox, output
):
    initial_views = [(item, 0) for item in range(1000)] + [(7, 300)]
    new_views = [(item, 310) for item in range(995, 2000)]
    write_events(inbox, *initial_views)
    assert rank_item_events(spark, inbox, output).count() == 5
    assert read_state_store(spark, output, "ranking").count() == 11 + 12
    write_events(inbox, *new_views)
    assert collect_sorted(
        rank_item_events(spark, inbox, output, options=RUN_TO_END)
    ) == expected_leaderboard(initial_views + new_views)
