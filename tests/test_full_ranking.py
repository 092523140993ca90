"""The full ranking shuffles only narrow rows and ranks edge-case input correctly."""

import re

import pytest

from clickrank import SlidingWindow
from clickrank.functions.epoch import SECOND
from clickrank.operators.ranking import rank_all_keys
from clickrank.plans.rankings import item_window_ranks
from tests.support import (
    START_S,
    make_event,
    expected_leaderboard,
    make_df,
    write_parquet_file,
    collect_sorted,
)


def test_running_sum_terms_are_not_shuffled_or_sorted(spark, shop_data, capsys):
    item_window_ranks(spark, shop_data).explain("formatted")
    plan = capsys.readouterr().out

    def get_input_column_counts(operator):
        return [
            int(count)
            for count in re.findall(rf"\(\d+\) {operator}\nInput \[(\d+)\]", plan)
        ]

    assert max(get_input_column_counts("Exchange")) <= 6
    assert max(get_input_column_counts("Sort")) <= 7


def test_ranks_duplicates_and_extreme_ids_but_skips_incomplete_events(spark, tmp_path):
    table_dir = tmp_path / "behavior_events.parquet"
    table_dir.mkdir()
    write_parquet_file(
        table_dir,
        "behavior_events",
        [
            make_event(None, 5),
            make_event(3, None),
            make_event(3, 5, None),
            make_event(3, 5, ""),
        ],
    )
    assert collect_sorted(item_window_ranks(spark, str(tmp_path))) == []
    views = [
        (2**63 - 1, 0),
        (-(2**63), 299),
        (0, 300),
        (0, 300),
        (4, -START_S - 1),
        (5, -START_S),
    ]
    write_parquet_file(
        table_dir, "behavior_events", [make_event(*view) for view in views]
    )
    assert collect_sorted(
        item_window_ranks(spark, str(tmp_path))
    ) == expected_leaderboard(views, n=None)


@pytest.mark.parametrize("size, slide", [(600, 600), (700, 9)])
def test_ranking_matches_reference_for_tumbling_and_heavily_overlapping_windows(
    spark, size, slide
):
    hits = [(seconds % 7, seconds) for seconds in range(0, 3000, 110)]
    views_df = make_df(spark, "behavior_events", [make_event(*hit) for hit in hits])
    ranking_df = rank_all_keys(
        views_df, "item_id", SlidingWindow(size * SECOND, slide * SECOND)
    )
    assert collect_sorted(ranking_df) == expected_leaderboard(hits, None, size, slide)
