from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm import queries
from clickrank.llm.decontamination import (
    ContaminationLimits,
    decontaminate,
    find_contamination,
)
from clickrank.llm.suffix_automaton import WindowAutomaton
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    collect_multiset,
    expected_contamination,
    make_documents_df,
    sha256,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None, max_examples=300)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 5))
def test_automaton_finds_all_ngram_occurrences(items, words, ngram_size):
    automaton = WindowAutomaton(list(enumerate(items)), ngram_size)
    assert {
        (start, end, label)
        for start, end, labels in automaton.occurrences(words)
        for label in labels
    } == {
        (start, start + length, label)
        for label, item in enumerate(items)
        if (length := min(ngram_size, len(item)))
        for offset in range(len(item) - length + 1)
        for start in range(len(words))
        if words[start : start + length] == item[offset : offset + length]
    }


@pytest.mark.parametrize("block_words", [1000, 16])
def test_handles_edge_cases_with_single_or_multiple_blocks(
    spark, odd_docs, block_words
):
    items = [
        (10, "ROW, that"),
        (10, "ROW, that"),
        (9, "that is"),
        (None, "twin"),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, " ".join(LONG_TEXT.split()[-35:])), (4, "École")]
    result_df = find_contamination(
        odd_docs,
        make_items_df(spark, items),
        ContaminationLimits(block_words=block_words),
    )
    expected = expected_contamination([text for _, text in EDGE_CASE_ROWS], items)
    assert collect_multiset(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == Counter(
        (doc_id, n_words, len(hit_positions), tuple(item_ids))
        for (doc_id, _), (n_words, hit_positions, item_ids) in zip(
            EDGE_CASE_ROWS, expected
        )
    )


def test_removes_matching_spans_and_drops_heavily_contaminated_documents(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "Café au lait: One, two; THREE four! And then some more words."),
            (2, "one two three, mostly"),
            (3, "one two and three four"),
            (4, None),
        ],
    )
    cleaned_df = decontaminate(
        docs,
        make_items_df(spark, [(1, "one two three four five")]),
        ContaminationLimits(window=3),
    )
    expected = [
        (1, "Café au lait: ! And then some more words."),
        (3, "one two and three four"),
        (4, None),
    ]
    assert_filtered_rows(cleaned_df, docs, expected)


def test_handles_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    assert_filtered_rows(
        decontaminate(odd_docs, make_items_df(spark, [])), odd_docs, EDGE_CASE_ROWS
    )
    assert (
        find_contamination(no_docs, make_items_df(spark, [(1, "word")])).collect() == []
    )


def test_matches_reference_on_sample_corpus(spark, corpus_folder, corpus, benchmark):
    expected = list(expected_contamination([text for _, text in corpus], benchmark))
    assert any(hit_positions for _, hit_positions, _ in expected)
    assert collect_multiset(
        queries.benchmark_contamination(spark, corpus_folder).drop("kept")
    ) == Counter(
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for (doc_id, _), (n_words, hit_positions, item_ids) in zip(corpus, expected)
    )
