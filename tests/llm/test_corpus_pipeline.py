from collections import Counter

import corpus_pipeline
from clickrank.llm.queries import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    expected_contamination,
    library_encoding,
    lower_ascii,
    near_duplicate_groups,
)


def expected_pipeline_output(rows, benchmark_items):
    """Compute the expected output of the last four stages from the rows that pass the language filter."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    exact_deduped = {
        lower_ascii(text): (doc_id, text) for doc_id, text in sorted_rows
    }.values()
    near_deduped = [group[0] for group in near_duplicate_groups(exact_deduped)]
    contamination = expected_contamination(
        [text for _, text in near_deduped], benchmark_items
    )
    decontaminated = [
        row
        for row, (_, hit_positions, _) in zip(near_deduped, contamination)
        if not hit_positions
    ]
    assert len(rows) > len(exact_deduped) > len(near_deduped) > len(decontaminated) > 0
    tokenized = [
        (doc_id, tuple(library_encoding().encode_ordinary(text)))
        for doc_id, text in decontaminated
    ]
    return Counter(
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in tokenized
    )


def test_matches_reference_on_sample_corpus(
    own_shared_folder, with_near_copies, benchmark
):
    spark, checkpoint_dir = own_shared_folder
    corpus_folder, corpus = with_near_copies
    known_language_df = corpus_pipeline.keep_known_languages(
        spark, DOCUMENTS.read(spark, corpus_folder), corpus_folder
    )
    rows = known_language_df.select("doc_id", "text").collect()
    assert len(rows) >= 0.99 * len(corpus)

    assert collect_multiset(
        corpus_pipeline.run(spark, corpus_folder)
    ) == expected_pipeline_output(rows, benchmark)
    assert len(list(checkpoint_dir.iterdir())) == 1


def test_handles_edge_cases(spark, odd_folder):
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    assert collect_multiset(
        corpus_pipeline.run(spark, odd_folder)
    ) == expected_pipeline_output(rows_with_letters, [(1, "anonymous twin")])


def test_every_stage_handles_empty_input(spark, odd_folder, no_docs):
    *filtered_dfs, tokenized_df = (
        stage(spark, no_docs, odd_folder) for _, stage in corpus_pipeline.STAGES
    )
    assert [(df.columns, df.collect()) for df in filtered_dfs] == [
        (no_docs.columns, [])
    ] * 4
    assert tokenized_df.collect() == []


def test_tokenization_handles_null_and_empty_text(spark, odd_folder, odd_docs):
    result_df = corpus_pipeline.tokenise(
        spark, odd_docs.filter("doc_id IN (1, 2)"), odd_folder
    )
    assert collect_multiset(result_df) == Counter([(1, (), 0, True), (2, (), 0, True)])
