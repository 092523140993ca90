"""Tests for log parsing. All log lines are synthetic, and many are intentionally malformed."""

import re
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import unix_seconds

from clickrank import parse_access_lines, parse_behavior_lines
from tests.support import make_df, collect_sorted


def collect_parse_results(spark, parser, lines, **options):
    """Return the parsed fields of each line, or its rejection reason if it is malformed."""
    numbered_lines = make_df(
        spark,
        "behavior_lines",
        [("log", line_no, text) for line_no, text in enumerate(lines)],
    )
    parsed = parser(numbered_lines, **options)
    rows = parsed.rows.withColumn("ts", unix_seconds("ts")).orderBy("line_no").collect()
    assert collect_sorted(parsed.rejects, "line_no") == [
        (row.line_no,) for row in rows if row.reason
    ]
    return [row.reason or tuple(row[name] for name in parsed.fields) for row in rows]


def test_behavior_parser_does_not_trim_or_unquote_fields(spark):
    expected = {
        "1,2,3,pv,1511658000": (1, 2, 3, "pv", 1511658000),
        "+1,-02,3,pv,0,extra,": (1, -2, 3, "pv", 0),
        '1,2,3,"pv",9999999999': (1, 2, 3, '"pv"', 9999999999),
        "1,2,3,,5": (1, 2, 3, "", 5),
        None: "too_few_fields",
        "": "too_few_fields",
        "1,2,3,pv,,": "too_few_fields",
        "user,item,category,behavior,ts": "bad_user_id",
        "1, 2,3,pv,5": "bad_item_id",
        "1,2.0,3,pv,5": "bad_item_id",
        "1,2,2147483648,pv,5": "bad_category_id",
        "1,2,3,pv,,x": "bad_time",
        "1,2,3,pv,5\n": "bad_time",
        "1,2,3,pv,1511658000000": "bad_time",
    }
    assert collect_parse_results(spark, parse_behavior_lines, expected) == list(
        expected.values()
    )


def test_access_parser_ignores_utc_offset_and_rejects_invalid_timestamps(spark):
    expected = {
        "a - b 17/05/2015:10:05:03 +0800 GET /a HTTP/1.1": (
            "a",
            "-",
            1431857103,
            "GET",
            "/a",
        ),
        "a - - 7/5/2015:1:5:3 +0000 GET /a": ("a", "-", 1430960703, "GET", "/a"),
        "a - - 10/03/2024:02:30:00 +0000 GET  /a": ("a", "-", 1710037800, "GET", ""),
        "a - - 17/05/2015:10:05:03 +0000 GET ": "too_few_fields",
        "a - - [17/May/2015:10:05:03 +0000] GET /a": "bad_time_format",
        "a - - 17/05/2015:10:05:03x +0000 GET /a": "bad_time_format",
        "a - - 32/05/2015:10:05:03 +0000 GET /a": "impossible_time",
        "a - - 17/05/2015:10:05:60 +0000 GET /a": "impossible_time",
        "a - - 31/12/1969:23:59:59 +0000 GET /a": "impossible_time",
    }
    assert collect_parse_results(spark, parse_access_lines, expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("zone, hours_ahead", [("+08:00", 8), ("Europe/Berlin", 2)])
def test_access_timestamps_are_parsed_in_given_time_zone(spark, zone, hours_ahead):
    [fields] = collect_parse_results(
        spark, parse_access_lines, ["a - - 17/05/2015:10:05:03 +0000 GET /a"], zone=zone
    )
    assert fields[2] == 1431857103 - 3600 * hours_ahead


def test_parser_splits_lines_into_events_and_rejects(spark):
    parsed = parse_behavior_lines(
        make_df(spark, "behavior_lines", [("log", 1, "1,2,3,pv,5"), ("log", 2, "oops")])
    )
    assert collect_sorted(parsed.events.drop("ts")) == [("log", 1, 1, 2, 3, "pv")]
    assert collect_sorted(parsed.rejects) == [("log", 2, "oops", "too_few_fields")]


def test_strict_parsing_fails_on_malformed_line_despite_downstream_filter(spark):
    lines = make_df(
        spark, "behavior_lines", [("log", 1, "1,2,3,pv,5"), ("log", 2, "x,2,3,buy,5")]
    )
    with pytest.raises(
        PySparkException, match=r"malformed log line \(bad_user_id\): x,2,3,buy,5"
    ):
        parse_behavior_lines(lines, strict=True).events.filter(
            "behavior = 'pv'"
        ).select("item_id").collect()


def reference_parse_behavior(text):
    fields = text.rstrip(",").split(",")
    if len(fields) < 5:
        return "too_few_fields"
    range_checks = {
        "bad_user_id": (0, range(-(2**63), 2**63)),
        "bad_item_id": (1, range(-(2**63), 2**63)),
        "bad_category_id": (2, range(-(2**31), 2**31)),
        "bad_time": (4, range(10**10)),
    }
    for reason, (index, valid_range) in range_checks.items():
        if (
            not re.fullmatch("[+-]?[0-9]+", fields[index])
            or int(fields[index]) not in valid_range
        ):
            return reason
    return (*map(int, fields[:3]), fields[3], int(fields[4]))


def reference_parse_access_time(day, month, year, hour, minute, second):
    try:
        seconds = datetime(
            year, month, day, hour, minute, second, tzinfo=UTC
        ).timestamp()
    except ValueError:
        return "impossible_time"
    return ("a", "-", seconds, "GET", "/") if seconds >= 0 else "impossible_time"


large_batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
number_like = st.one_of(
    st.integers(0, 99).map(str),
    st.integers().map("{:+03}".format),
    st.text("0 1.+-e\t٣", max_size=3),
)


@large_batch_settings
@given(
    st.lists(
        st.lists(number_like, min_size=4, max_size=6).map(",".join),
        min_size=80,
        max_size=80,
    )
)
def test_random_behavior_lines_match_reference_parser(spark, lines):
    assert collect_parse_results(spark, parse_behavior_lines, lines) == [
        reference_parse_behavior(text) for text in lines
    ]


@large_batch_settings
@given(
    st.lists(
        st.tuples(
            *(st.integers(0, max_value) for max_value in (32, 13, 9999, 24, 60, 60))
        ),
        min_size=150,
        max_size=150,
    )
)
def test_random_access_timestamps_match_reference_parser(spark, times):
    lines = [
        "a - - {}/{:02}/{:04}:{}:{:02}:{} +0000 GET /".format(*time_parts)
        for time_parts in times
    ]
    assert collect_parse_results(spark, parse_access_lines, lines) == [
        reference_parse_access_time(*time_parts) for time_parts in times
    ]
