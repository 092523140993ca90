"""Verify that stored counts are pruned to top-N candidates before they are sorted in SQL."""

import pytest

from clickrank.operators.sql import TOP_N_CANDIDATES_SQL, named_view, rank_counts_in_sql
from tests.support import collect_sorted


@pytest.mark.parametrize("n, contender_cnt", [(1, 2), (2, 6), (4, 6), (5, 106)])
def test_ranks_only_top_n_candidates_and_keeps_ties_at_cutoff(spark, n, contender_cnt):
    large_window_rows = [
        (item, cnt, 300) for item, cnt in enumerate([1] * 100 + [5, 5, 5, 9])
    ]
    counts = spark.createDataFrame(
        [*large_window_rows, (1, 1, 600), (2, 2, 600)],
        "item_id LONG, cnt LONG, window_end_ms LONG",
    )
    with named_view(counts, "counts") as view_name:
        assert (
            spark.sql(TOP_N_CANDIDATES_SQL.format(counts=view_name, n=n)).count()
            == contender_cnt
        )
    assert collect_sorted(rank_counts_in_sql(counts, n, stored=True)) == collect_sorted(
        rank_counts_in_sql(counts, n)
    )
