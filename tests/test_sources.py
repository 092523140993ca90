import gzip
from pathlib import Path

from clickrank.sources import logs as log_files
from clickrank.sources.generic_events import as_behavior_events
from clickrank.sources.logs import read_lines, read_numbered_lines, list_new_files
from clickrank.sources.replay import as_log_files, by_event_time, split_by_file, replay
from tests.support import ts_at, make_event, make_df, collect_sorted


def test_line_numbers_continue_across_file_splits(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    (Path(inbox) / "long.log").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    (Path(inbox) / "short.log").write_text("1\r\n2\r\n3")
    (Path(inbox) / "packed.log.gz").write_bytes(gzip.compress(b"1\n2\n"))
    lines = read_numbered_lines(session, inbox).collect()
    assert len(lines) == 2005
    assert all(row.line == str(row.line_no) for row in lines)


def test_processed_files_are_not_reopened_and_file_names_are_not_treated_as_globs(
    spark, inbox
):
    (Path(inbox) / "old.log.gz").write_bytes(gzip.compress(b"old\n"))
    processed_df = spark.createDataFrame(read_lines(spark, inbox).collect())
    assert (
        collect_sorted(
            read_lines(spark, *list_new_files(spark, inbox, processed_df)), "line"
        )
        == []
    )

    # Intentionally corrupt the processed file so that reopening it would fail.
    (Path(inbox) / "old.log.gz").write_bytes(b"not gzip")
    (Path(inbox) / "new [1] {a,b} 100%+ü.log").write_text("new\n")
    assert collect_sorted(
        read_lines(spark, *list_new_files(spark, inbox, processed_df)), "line"
    ) == [("new",)]


def test_all_new_files_are_listed_in_bounded_groups(spark, inbox, monkeypatch):
    monkeypatch.setattr(log_files, "FILES_PER_GROUP", 2)
    for name in "abcde":
        Path(inbox, name).write_text("line\n")
    groups = list(list_new_files(spark, inbox, read_lines(spark, inbox).limit(0)))
    assert list(map(len, groups)) == [2, 2, 1]
    assert sorted(path[-1] for group in groups for path in group) == list("abcde")


def test_lines_round_trip_through_log_files(spark):
    texts = [
        "\N{ZERO WIDTH NO-BREAK SPACE}a",
        "\N{ZERO WIDTH NO-BREAK SPACE}a",
        "",
        "  ",
        '"q",商店\t',
        "\x00",
        "",
    ]
    lines = make_df(
        spark,
        "behavior_lines",
        [("log", line_no, text) for line_no, text in enumerate(texts)],
    ).coalesce(1)
    with as_log_files(lines) as log_dir:
        assert collect_sorted(read_lines(spark, log_dir), "line") == sorted(
            (text,) for text in texts
        )


def test_split_by_file_keeps_each_file_in_one_batch(spark):
    lines = make_df(
        spark,
        "behavior_lines",
        [(name, line_no, "") for name in "abcdef" for line_no in (1, 2)],
    )
    names_per_batch = [
        "".join(name for (name,) in collect_sorted(batch, "file_name"))
        for batch in split_by_file(lines, 3)
    ]
    assert names_per_batch == ["aabb", "ccdd", "eeff"]


def test_replay_by_event_time_writes_each_row_exactly_once(spark):
    events = make_df(
        spark,
        "behavior_events",
        [make_event(9, None), *(make_event(item, 10 * item) for item in range(4))],
    )
    runs = []

    def record_run(input_dir, is_last):
        input_df = spark.read.option("recursiveFileLookup", True).parquet(input_dir)
        runs.append(
            ([item for (item,) in collect_sorted(input_df, "item_id")], is_last)
        )

    replay(events, by_event_time(events), record_run)
    assert runs == [([0, 1, 9], False), ([0, 1, 2, 3, 9], True)]


def test_json_properties_with_trailing_text_yield_no_item_id(spark):
    # All payloads except the first are intentionally malformed.
    payloads = [
        ' {"k":7} ',
        '{"k":1}]',
        '{"k":2}] junk',
        '{"k":3},{"k":4}',
        '{"k":5},{"k":"end"}]',
        '{"k":6} junk',
        "",
    ]
    events = make_df(
        spark,
        "events",
        [(ts_at(0), user, "view", payload) for user, payload in enumerate(payloads)],
    )
    assert collect_sorted(as_behavior_events(events).dropna(), "item_id") == [(7,)]
