import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import queries
from clickrank.llm.gray_index import GrayIndex
from clickrank.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    collect_multiset,
    fingerprint,
    hamming_groups,
    near_duplicate_groups,
)


def clustered_fingerprints(seed, count):
    """Generate chains of fingerprints, each a few bits from an earlier one, plus a dense cluster near zero."""
    rng = random.Random(seed)
    values = [2**64 - 1, 2**63, *range(40), *(rng.getrandbits(64) for _ in range(60))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(sorted(set(values)), np.uint64)


def expected_components(values, edges):
    component_by_value = {value: frozenset([value]) for value in values}
    for source, target in edges:
        merged = component_by_value[source % 2**64] | component_by_value[target % 2**64]
        component_by_value.update(dict.fromkeys(merged, merged))
    return set(component_by_value.values())


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_index_finds_each_pair_within_hamming_distance_once(distance):
    index = GrayIndex(clustered_fingerprints(distance, 600))
    values = index.fingerprints.tolist()
    actual = [
        pair
        for batch in index.close_pairs(distance)
        for pair in zip(*(side.tolist() for side in batch))
    ]
    pairs = itertools.combinations(range(len(values)), 2)
    expected = [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= distance
    ]
    assert sorted(actual) == expected

    edges = list(
        zip(*(endpoints.tolist() for endpoints in index.spanning_links(distance)))
    )
    groups = hamming_groups(values, distance)
    assert expected_components(values, edges) == groups
    assert len(edges) == len(values) - len(groups)


def test_adjacent_index_entries_differ_by_one_bit():
    ordered = GrayIndex(np.arange(256, dtype=np.uint64)).fingerprints
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


def test_splitting_oversized_blocks_preserves_connected_components(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(57 if i % 2 else 64) for i in range(150)]
    for value in values * 3:
        values.append(
            value
            ^ sum(1 << bit for bit in rng.sample(range(48, 64), rng.randint(2, 4)))
        )
    df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    )
    assert expected_components(
        values, link_fingerprints(df, SimHashConfig(block_size=30)).collect()
    ) == hamming_groups(values)


def test_edge_case_rows(odd_docs):
    assert collect_multiset(
        find_near_duplicates(odd_docs), "doc_id", "component_id", "kept"
    ) == Counter(
        (row[0], group[0][0], i == 0)
        for group in near_duplicate_groups(EDGE_CASE_ROWS)
        for i, row in enumerate(group)
    )


def test_deduplication_leaves_retained_rows_unchanged(odd_docs):
    assert_filtered_rows(
        drop_near_duplicates(odd_docs),
        odd_docs,
        [group[0] for group in near_duplicate_groups(EDGE_CASE_ROWS)],
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_stored_corpus_matches_reference(spark, with_near_copies):
    corpus_folder, corpus = with_near_copies
    expected = [
        (row[0], f"{fingerprint(row[1]):016x}", group[0][0])
        for group in near_duplicate_groups(corpus)
        for row in group
    ]
    fingerprints = defaultdict(set)
    for _, value, component in expected:
        fingerprints[component].add(value)
    assert max(map(len, fingerprints.values())) > 1
    assert collect_multiset(queries.near_duplicates(spark, corpus_folder)) == Counter(
        expected
    )
