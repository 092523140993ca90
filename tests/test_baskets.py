"""The task count scales with the number of co-viewed item pairs, so task size stays bounded."""

import re

from clickrank.analyses.shoppers import find_coviewed_items
from tests.support import make_event, make_df, collect_sorted


def test_partition_count_scales_with_pairs_and_users_count_once_per_pair(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("clickrank.operators.partitions.ROWS_PER_TASK", 6)
    views = [
        make_event(item, seconds, user=user)
        for user in range(20)
        for seconds in (0, 3600)
        for item in range(3)
    ]
    coviewed_df = find_coviewed_items(make_df(spark, "behavior_events", views), n=1)
    assert collect_sorted(coviewed_df) == [(0, 1, 20, 1), (1, 0, 20, 1), (2, 0, 20, 1)]
    coviewed_df.explain()
    assert re.search(r"hashpartitioning\(user_id#\w+, 20\)", capsys.readouterr().out)
