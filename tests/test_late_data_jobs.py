"""Tests for jobs that update published rankings or track late-arriving data."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from clickrank.functions.epoch import HOUR, to_epoch_ms
from clickrank.jobs.corrections import publish_boards, read_leaderboards, repair_boards
from clickrank.jobs.history import roll_up_counts
from clickrank.jobs.late_events import count_pages_keeping_late
from clickrank.jobs.leaderboards import count_item_events
from clickrank.jobs.live import (
    keep_item_leaderboard,
    keep_page_leaderboard,
    log_item_ranking_changes,
)
from clickrank.plans import sql_parts as sql
from clickrank.plans.late_data import (
    STREAM_ITEM_COUNTS_DROP_LATE_SQL,
    stream_item_counts_drop_late,
    stream_late_requests,
)
from clickrank.sources.replay import by_arrival_date, replay
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.streaming.job import RUN_TO_END, StreamOptions
from tests.support import (
    SAMPLE,
    SAMPLE_VIEWS,
    ts_at,
    make_event,
    expected_leaderboard,
    delete_last_commit,
    make_df,
    write_parquet_file,
    write_log_file,
    line,
    epoch_ms_at,
    connect_duckdb,
    make_request,
    collect_sorted,
    window_ends,
)

LEADERBOARD_COLUMNS = ["window_end_ms", "item_id", "cnt", "row_num"]
DAY_S = 86_400


def apply_changelog(changes):
    """Apply a changelog in order, validating each insert and retraction. Return the final rows and the batch sizes."""
    table, batch_sizes = set(), Counter()
    for version, is_insert, *entry in collect_sorted(
        changes, "version", changes.is_insert.cast("boolean"), *LEADERBOARD_COLUMNS
    ):
        assert (tuple(entry) in table) != is_insert
        table ^= {tuple(entry)}
        batch_sizes[version, is_insert] += 1
    return sorted(table), list(batch_sizes.values())


def test_sql_changelog_retracts_stale_rows_without_duplicates_after_crash(
    spark, inbox, output, capsys
):
    write_log_file(inbox, [line(*fields) for fields in SAMPLE[:11]])
    log_item_ranking_changes(spark, inbox, output)
    delete_last_commit(output, "leaderboard")
    write_log_file(inbox, [line(*fields) for fields in SAMPLE[11:]])
    ranking = log_item_ranking_changes(
        spark, inbox, output, console=True, options=RUN_TO_END
    )
    console_lines = capsys.readouterr().out.splitlines()
    assert (len(console_lines), console_lines[0]) == (
        33 + 34,
        f"(False, 103, 1, {epoch_ms_at(600)}, 3)",
    )

    base_path = f"{output}/leaderboard"
    changes = spark.read.option("basePath", base_path).parquet(
        f"{base_path}/version=*/table=changes"
    )
    assert apply_changelog(changes) == (
        expected_leaderboard(SAMPLE_VIEWS),
        [60, 33, 34],
    )
    assert collect_sorted(ranking, *LEADERBOARD_COLUMNS) == expected_leaderboard(
        SAMPLE_VIEWS
    )


def test_sql_changelog_windows_emitted_together_share_one_state_row(
    spark, inbox, output
):
    def run_job():
        ranking = log_item_ranking_changes(
            spark, inbox, output, options=StreamOptions(release_every=HOUR)
        )
        state = spark.read.format("statestore").load(f"{output}/progress/leaderboard")
        return collect_sorted(ranking, *LEADERBOARD_COLUMNS), collect_sorted(
            state, "key.item_id"
        )

    write_log_file(inbox, [line(1, 0), line(1, 900)])
    assert run_job() == (expected_leaderboard([(1, 0), (1, 900)]), [(1,), (1,)])
    write_log_file(inbox, [line(2, 3600, "buy")])
    assert run_job() == (expected_leaderboard([(1, 0), (1, 900)]), [(1,)])


def test_retried_batch_writes_no_duplicate_changes(spark, inbox, output):
    write_parquet_file(
        inbox, "behavior_events", [make_event(*fields) for fields in SAMPLE[:11]]
    )
    keep_item_leaderboard(spark, inbox, output)
    delete_last_commit(output, "leaderboard")
    write_parquet_file(
        inbox,
        "behavior_events",
        [make_event(*fields, arrived=DAY_S) for fields in SAMPLE[11:]],
    )
    ranking, changes = keep_item_leaderboard(spark, inbox, output)
    assert apply_changelog(changes) == (
        expected_leaderboard(SAMPLE_VIEWS),
        [60, 33, 34],
    )
    assert collect_sorted(ranking, *LEADERBOARD_COLUMNS) == expected_leaderboard(
        SAMPLE_VIEWS
    )


def test_upsert_of_very_late_requests_updates_only_affected_rows_and_partitions(
    spark, inbox, output
):
    write_parquet_file(
        inbox,
        "access_events",
        [
            make_request("/a", 0),
            make_request("/a", 1),
            make_request("/z", 5 * DAY_S, arrived=0),
        ],
    )
    keep_page_leaderboard(spark, inbox, output)
    write_parquet_file(
        inbox, "access_events", [make_request("/b", 2, arrived=30 * DAY_S)]
    )
    ranking = keep_page_leaderboard(spark, inbox, output).ranking
    assert set(collect_sorted(ranking, "url", "row_num", "changed_on")) == {
        ("/a", 1, date(2017, 11, 26)),
        ("/z", 1, date(2017, 11, 26)),
        ("/b", 2, date(2017, 12, 26)),
    }
    assert (
        len(
            list(
                Path(output, "leaderboard", "version=1", "table=ranking").glob("part=*")
            )
        )
        == 1
    )


def test_late_view_promotes_unranked_item_without_rewriting_its_date_partition(
    spark, inbox, output
):
    views = [(item, 0) for item in range(200)]
    write_parquet_file(inbox, "behavior_events", [make_event(*view) for view in views])
    keep_item_leaderboard(spark, inbox, output)
    write_parquet_file(inbox, "behavior_events", [make_event(150, 400, arrived=DAY_S)])
    ranking = keep_item_leaderboard(spark, inbox, output).ranking
    assert collect_sorted(ranking, *LEADERBOARD_COLUMNS) == expected_leaderboard(
        [*views, (150, 400)]
    )
    assert (
        spark.read.parquet(f"{output}/leaderboard/version=1/table=spans").count() == 1
    )


def test_counted_and_missed_windows_sum_to_twelve_per_request(spark, inbox, output):
    write_parquet_file(
        inbox,
        "access_events",
        [make_request("/on-time", 0), make_request(None, 660, "POST")],
    )
    count_pages_keeping_late(spark, inbox, output)
    delete_last_commit(output, "deliveries")
    write_parquet_file(
        inbox,
        "access_events",
        [
            make_request("/late", 599),
            make_request("/lost", -4000),
            make_request("/just-in", 600),
        ],
    )
    counts, late_requests = count_pages_keeping_late(
        spark, inbox, output, options=RUN_TO_END
    )
    assert collect_sorted(
        late_requests, "url", "watermark_ms", "missed_window_cnt"
    ) == [("/late", epoch_ms_at(600), 1), ("/lost", epoch_ms_at(600), 12)]
    assert dict(collect_sorted(counts.groupBy("url").sum("cnt"))) == {
        "/on-time": 12,
        "/late": 11,
        "/just-in": 12,
    }


def test_page_counts_exclude_late_requests_only_from_closed_windows(
    spark, awkward_data, output
):
    def run_job(input_dir, is_last):
        return count_pages_keeping_late(
            spark, input_dir, output, options=RUN_TO_END.ending_if(is_last)
        ).counts

    counts = replay(ACCESS_EVENTS.read(spark, awkward_data), by_arrival_date(), run_job)
    expected_sql = f"""
        SELECT url, window_end_ms, count(*) FROM {sql.assign_windows(sql.requests_in(sql.with_max_event_time_by_delivery(sql.ACCESS)))}
        WHERE clock_ms IS NULL OR window_end_ms > clock_ms - 60000 GROUP BY ALL ORDER BY ALL"""
    assert (
        collect_sorted(counts)
        == connect_duckdb(awkward_data).sql(expected_sql).fetchall()
    )


def test_native_spark_watermark_drops_same_views_as_reference_sql(
    spark, awkward_data, output
):
    def run_job(input_dir, is_last):
        return count_item_events(
            spark, input_dir, output, options=RUN_TO_END.ending_if(is_last)
        )

    counts = replay(
        BEHAVIOR_EVENTS.read(spark, awkward_data), by_arrival_date(), run_job
    )
    assert collect_sorted(counts) == sorted(
        connect_duckdb(awkward_data).sql(STREAM_ITEM_COUNTS_DROP_LATE_SQL).fetchall()
    )


def read_with_max_event_time(path):
    """Yield (row, event time, max event time across earlier arrival dates) for each row with a non-null timestamp."""
    batches, max_event_time_ms = defaultdict(list), float("-inf")
    for row in pq.read_table(path).to_pylist():
        if row["ts"]:
            batches[row["arrived_at"].date()].append((row, to_epoch_ms(row["ts"])))
    for _, batch in sorted(batches.items()):
        yield from ((row, ts_ms, max_event_time_ms) for row, ts_ms in batch)
        max_event_time_ms = max(max_event_time_ms, *(ts_ms for _, ts_ms in batch))


def test_dropping_late_views_matches_python_reference(spark, shop_data):
    expected = Counter(
        (row["item_id"], window_end_ms)
        for row, ts_ms, max_event_time_ms in read_with_max_event_time(
            BEHAVIOR_EVENTS.path(shop_data)
        )
        if row["behavior"] == "pv" and row["item_id"] is not None
        for window_end_ms in window_ends(ts_ms)
        if window_end_ms > max_event_time_ms
    )
    assert collect_sorted(stream_item_counts_drop_late(spark, shop_data)) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_late_requests_match_python_reference(spark, shop_data):
    expected = Counter(
        (row["ip"], row["url"], ts_ms, max_event_time_ms - 60_000, missed_window_cnt)
        for row, ts_ms, max_event_time_ms in read_with_max_event_time(
            ACCESS_EVENTS.path(shop_data)
        )
        if row["http_method"] == "GET" and row["url"] is not None
        if (
            missed_window_cnt := sum(
                window_end_ms <= max_event_time_ms - 60_000
                for window_end_ms in window_ends(ts_ms)
            )
        )
    )
    assert (
        expected
        and Counter(collect_sorted(stream_late_requests(spark, shop_data))) == expected
    )


def test_repair_merges_corrections_and_is_idempotent(spark, output):
    rows = [
        make_event(1, 0),
        make_event(2, 1, arrived=300),
        make_event(2, 2, arrived=600),
        make_event(9, 5 * DAY_S),
    ]
    events = make_df(spark, "behavior_events", rows)
    publish_boards(events, output)
    corrections = collect_sorted(repair_boards(events, output))
    assert corrections == [
        (epoch_ms_at(300), 1, 1, 1, 2, 2),
        (epoch_ms_at(300), 2, None, None, 1, 1),
        (epoch_ms_at(600), 1, 1, 1, 2, 2),
        (epoch_ms_at(600), 2, 2, 1, 1, 1),
    ]
    assert collect_sorted(read_leaderboards(spark, output)) == expected_leaderboard(
        [(1, 0), (2, 1), (2, 2), (9, 5 * DAY_S)]
    )

    files_before = sorted(Path(output).rglob("*"))
    assert collect_sorted(repair_boards(events, output)) == corrections
    assert sorted(Path(output).rglob("*")) == files_before


def test_rollup_merges_late_views_and_rewrites_only_changed_partitions(spark, output):
    def run_rollup(day, *offsets_s):
        events = make_df(
            spark, "behavior_events", [make_event(1, seconds) for seconds in offsets_s]
        )
        return collect_sorted(
            roll_up_counts(events, output, ts_at(day * DAY_S)),
            "period_start_ms",
            "period_min",
            "cnt",
        )

    initial_counts = run_rollup(9, 0, DAY_S, 8 * DAY_S, 8 * DAY_S + 300)
    assert [row[1:] for row in initial_counts] == [(1440, 1), (1440, 1), (5, 1), (5, 1)]
    expected = [
        (epoch_ms_at(-3600), 1440, 2),
        (epoch_ms_at(DAY_S - 3600), 1440, 1),
        (epoch_ms_at(8 * DAY_S), 60, 2),
    ]
    assert run_rollup(10, 7200) == run_rollup(10, 7200) == expected
    assert (
        len(
            list(
                Path(output, f"version={epoch_ms_at(10 * DAY_S)}", "table=counts").glob(
                    "part=*"
                )
            )
        )
        == 2
    )
