"""Verify that the partition count scales with the number of recommendation candidates, keeping task size bounded."""

import re

from clickrank.models.recommend import recommend_popular
from tests.support import ts_at, make_event, make_df, collect_sorted


def test_partition_count_scales_with_candidates_and_seen_items(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("clickrank.operators.partitions.ROWS_PER_TASK", 3)
    views = make_df(
        spark,
        "behavior_events",
        [make_event(user % 2, 0, user=user) for user in range(20)],
    )
    recommendations = recommend_popular(views, ts_at(60), n=1)
    assert collect_sorted(recommendations, "user_id", "item_id") == [
        (user, 1 - user % 2) for user in range(20)
    ]
    recommendations.explain()
    assert re.search(
        r"hashpartitioning\(user_id#\w+, item_id#\w+, 20\)", capsys.readouterr().out
    )
