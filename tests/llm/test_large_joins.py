"""Check that the non-broadcast joins used for large corpora match the broadcast joins used for small ones."""

import pytest

from clickrank.llm import queries
from clickrank.operators import joins
from tests.llm.support import collect_multiset

JOIN_QUERIES = [
    queries.secret_spans,
    queries.deduplicated_lines,
    queries.balanced_shards,
    queries.exact_duplicates,
    queries.near_duplicates,
]


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_results_match_with_and_without_broadcast(
    spark, with_near_copies, monkeypatch, query
):
    data_dir, rows = with_near_copies
    broadcast_result = collect_multiset(query(spark, data_dir))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert collect_multiset(query(spark, data_dir)) == broadcast_result
    assert broadcast_result.total() == len(rows)
