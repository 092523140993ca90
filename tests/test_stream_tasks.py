"""The number of tasks that finalize closed windows scales with data volume."""

from collections import Counter
from pathlib import Path

import pytest

from clickrank.jobs.leaderboards import rank_item_events, rank_logged_items
from clickrank.streaming.job import RUN_TO_END
from tests.support import (
    make_event,
    expected_leaderboard,
    write_parquet_file,
    write_log_file,
    line,
    collect_sorted,
)

VIEWS = [(seconds % 17, seconds) for seconds in range(0, 7200, 20)]


def max_files_per_batch(output, table):
    return max(
        Counter(
            path.parent for path in Path(output, table).glob("version=*/*.parquet")
        ).values()
    )


@pytest.mark.parametrize("adaptive", [True, False])
def test_aqe_coalesces_small_ranking_without_changing_state_partitions(
    spark, inbox, output, adaptive
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 11)
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    for is_last, views in [(False, VIEWS[:200]), (True, VIEWS[200:])]:
        write_parquet_file(
            inbox, "behavior_events", [make_event(*view) for view in views]
        )
        ranking_df = rank_item_events(
            session, inbox, output, options=RUN_TO_END.ending_if(is_last)
        )
    assert collect_sorted(ranking_df) == expected_leaderboard(VIEWS)
    assert (max_files_per_batch(output, "ranking") == 1) == adaptive
    assert (
        len(list(Path(output, "progress", "ranking", "state", "0").glob("[0-9]*")))
        == 11
    )


def test_small_input_uses_one_task_each_for_counts_and_sql_ranking(
    spark, inbox, output
):
    write_log_file(inbox, [line(*view) for view in VIEWS])
    ranking_df = rank_logged_items(
        spark, inbox, output, view="few_counts", options=RUN_TO_END
    )
    assert collect_sorted(
        ranking_df, "window_end_ms", "item_id", "cnt", "row_num"
    ) == expected_leaderboard(VIEWS)
    assert (
        max_files_per_batch(output, "counts")
        == max_files_per_batch(output, "ranking")
        == 1
    )
