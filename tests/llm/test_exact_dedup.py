from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickrank.llm import exact_dedup, queries
from clickrank.llm.exact_dedup import (
    KeepPolicy,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from clickrank.storage.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    collect_multiset,
    make_documents_df,
    lower_ascii,
    sha256,
)


def expected_groups(rows, choose_id):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256(lower_ascii(text))].append(doc_id)
    result = Counter()
    for digest, ids in ids_by_digest.items():
        keep_id = choose_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        keep_index = ids.index(keep_id)
        result.update(
            (doc_id, keep_id, len(ids), index == keep_index, digest)
            for index, doc_id in enumerate(ids)
        )
    return result


@pytest.mark.parametrize(
    "keep, choose", [(KeepPolicy.SMALLEST_ID, min), (KeepPolicy.LARGEST_ID, max)]
)
def test_handles_edge_cases(odd_docs, keep, choose):
    assert collect_multiset(find_exact_duplicates(odd_docs, keep)) == expected_groups(
        EDGE_CASE_ROWS, choose
    )


def test_retained_rows_are_unchanged(odd_docs):
    expected_rows = set(EDGE_CASE_ROWS) - {
        (2, ""),
        (5, "a ROW that is REPEATED"),
        (None, "An anonymous twin"),
    }
    assert_filtered_rows(drop_exact_duplicates(odd_docs), odd_docs, expected_rows)


def test_balances_hot_keys_and_common_prefixes_with_one_native_shuffle(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    common_prefix = "A long preamble. " * 9
    rows = [
        (doc_id, "A popular text" if doc_id % 2 else f"{common_prefix}{doc_id // 6}")
        for doc_id in range(3000)
    ]
    assert collect_multiset(
        find_exact_duplicates(make_documents_df(spark, rows))
    ) == expected_groups(rows, min)

    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert (
        captured_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0]
        < len(rows) / 5
    )


def test_large_input_uses_more_ranges_than_shuffle_partitions(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[0],
    )
    docs = spark.range(0, 3000, numPartitions=30).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    assert collect_multiset(find_exact_duplicates(docs)) == expected_groups(
        docs.collect(), min
    )
    range_sizes = [
        size for _, size in captured_dfs[0].groupBy("range").count().collect()
    ]
    assert len(range_sizes) == 30 and max(range_sizes) < 200


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, corpus_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
    result_df = queries.exact_duplicates(spark, corpus_folder)
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall())
