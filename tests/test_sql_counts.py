"""Verify that SQL view counting avoids expanding each event into its windows and keeps task size bounded."""

import re

from clickrank.operators.sql import count_views_in_sql
from clickrank.operators.windows import DEFAULT_WINDOW
from tests.support import make_event, expected_counts, make_df, collect_sorted


def test_views_are_not_expanded_and_partitions_scale_with_count_rows(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("clickrank.operators.partitions.ROWS_PER_TASK", 24)
    views = [(i % 3, i**2 * 25) for i in range(40)]
    counts = count_views_in_sql(
        make_df(spark, "behavior_events", [make_event(*view) for view in views]),
        DEFAULT_WINDOW,
    )
    assert collect_sorted(counts, "item_id", "window_end_ms", "cnt") == expected_counts(
        views
    )
    counts.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and re.search(
        r"hashpartitioning\(item_id#\w+, 20\)", plan
    )
