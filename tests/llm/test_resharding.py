import itertools
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from clickrank.llm import queries
from clickrank.llm.resharding import ShardedTable
from clickrank.llm.transfers import plan_min_cost_transfers
from tests.llm.support import EDGE_CASE_ROWS, assert_filtered_rows


def triples_of(values):
    return st.lists(values, min_size=3, max_size=3)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, max_examples=200)
@given(
    triples_of(st.integers(0, 2)),
    triples_of(st.integers(0, 4)),
    triples_of(triples_of(st.integers(0, 9))),
)
def test_min_cost_flow_matches_brute_force(sizes, capacities, costs):
    assume(sum(sizes) <= sum(capacities))
    sources = [src for src, size in enumerate(sizes) for _ in range(size)]
    min_cost = min(
        sum(costs[src][dst] for src, dst in zip(sources, targets) if src != dst)
        for targets in itertools.product(range(3), repeat=len(sources))
        if all(targets.count(dst) <= capacities[dst] for dst in range(3))
    )
    transfers = plan_min_cost_transfers(sizes, capacities, costs)
    assert (
        sum(costs[src][dst] * n_bytes for src, dst, n_bytes in transfers if src != dst)
        == min_cost
    )
    assert [
        sum(n_bytes for src, _, n_bytes in transfers if src == shard)
        for shard in range(3)
    ] == sizes
    assert all(
        sum(n_bytes for _, dst, n_bytes in transfers if dst == shard)
        <= capacities[shard]
        for shard in range(3)
    )


@given(st.lists(st.integers(0, 10**13), max_size=30), st.integers(1, 30))
def test_moves_only_surplus_bytes(sizes, n_shards):
    capacity = -(-sum(sizes) // n_shards)
    moved_bytes = sum(
        n_bytes
        for src, dst, n_bytes in plan_min_cost_transfers(sizes, [capacity] * n_shards)
        if src != dst
    )
    assert moved_bytes == sum(
        max(size - capacity, 0) for size in sizes[:n_shards]
    ) + sum(sizes[n_shards:])


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="at least 10 bytes"):
        plan_min_cost_transfers([4, 6], [9])


def test_rewrites_only_files_spanning_block_boundaries(spark, tmp_path):
    original_dir = tmp_path / "old"
    original_dir.mkdir()
    for i in range(8):
        columns = {"doc_id": range(300 * i, 300 * i + 300), "text": ["same text"] * 300}
        pq.write_table(pa.table(columns), original_dir / f"part [{i}] 50%.parquet")
    original = ShardedTable.adopt(spark, str(original_dir), 2)
    resharded = original.reshard(f"{tmp_path}/grown", original.even_capacities(3))

    assert (original.sizes(), resharded.sizes()) == ([12_000] * 2, [8000] * 3)
    assert (
        len(
            {entry.file for entry in original.files}
            - {entry.file for entry in resharded.files}
        )
        == 2
    )
    before = {row.doc.doc_id: row.shard for row in original.rows().collect()}
    after = ShardedTable.open(spark, f"{tmp_path}/grown").rows().collect()
    assert sorted(row.doc.doc_id for row in after) == sorted(before)
    assert Counter(
        row.shard for row in after if row.shard != before[row.doc.doc_id]
    ) == {2: 800}
    assert_contiguous_slots(after)

    merged = resharded.reshard(f"{tmp_path}/merged", [24_000])
    assert merged.sizes() == [24_000]
    assert {entry.file for entry in merged.files} == {
        entry.file for entry in resharded.files
    }


def test_edge_case_rows(spark, odd_folder, odd_docs, tmp_path):
    original = ShardedTable.adopt(spark, f"{odd_folder}/documents.parquet", 16)
    resharded_df = original.reshard(str(tmp_path), original.even_capacities(16)).rows()
    assert_filtered_rows(resharded_df.select("doc.*"), odd_docs, EDGE_CASE_ROWS)
    assert_contiguous_slots(resharded_df.select("shard", "slot").collect())


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.balanced_shards(spark, str(tmp_path)).collect() == []


def test_balances_shards_of_stored_corpus(spark, corpus_folder, corpus):
    rows = queries.balanced_shards(spark, corpus_folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in corpus
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert_contiguous_slots(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert all(
        abs(size - sum(row.size for row in rows) / 16) <= max(row.size for row in rows)
        for size in sizes
    )
