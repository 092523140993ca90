import re
from collections import Counter

import pytest

from clickrank.llm import queries
from clickrank.llm.license_scan import find_licenses
from clickrank.llm.license_templates import TEMPLATES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
)


def collect_notices(spark, texts, **options):
    rows = find_licenses(
        make_documents_df(spark, list(enumerate(texts))), **options
    ).collect()
    return [row.notices for row in sorted(rows)]


def test_each_template_matches_only_its_own_license(spark):
    comments = (template.upper().replace("\n", "\n# ") for _, template in TEMPLATES)
    texts = [
        f"Some 😀 words first.\n# {comment} And more after." for comment in comments
    ]
    for (name, template), text, notices in zip(
        TEMPLATES, texts, collect_notices(spark, texts)
    ):
        assert [
            (notice.license, notice.similarity, notice.differences)
            for notice in notices
        ] == [(name, 1.0, [])]
        assert re.findall(
            r"\w+", text[notices[0].start : notices[0].end]
        ) == re.findall(r"\w+", template.upper())


def test_reports_differences_from_template(spark):
    # These edits to the license text are synthetic test data.
    text = (
        dict(TEMPLATES)["MIT"]
        .replace("any person", "any friendly person")
        .replace("merge, ", "")
    )
    [[notice]] = collect_notices(spark, [text.replace("furnished", "given")])
    assert notice.license == "MIT"
    assert notice.differences == [
        (None, "friendly"),
        ("merge", None),
        ("furnished", "given"),
    ]


def test_rejects_semantic_changes_and_incidental_mentions(spark):
    texts = [
        "This is not licensed under the MIT License.",
        "Licensed under the Foo License.",
        "Licensed under CC BY-NC 3.0.",
        "Licensed under the GNU General Public License, version 1.",
        "The driving license was released with permission; human rights are reserved for none.",
    ]
    assert collect_notices(spark, texts) == [[]] * len(texts)


def test_finds_all_notices_in_long_text(spark):
    suffix = (
        " Released under the MIT License. All rights reserved." * 20
        + " Licensed under CC BY-SA 4.0"
    )
    [notices] = collect_notices(spark, [LONG_TEXT + suffix])
    assert [notice.license for notice in notices] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ] * 20 + ["CC-BY-SA-4.0"]


def test_custom_templates_break_ties_by_order_and_require_cues(spark, no_docs):
    template = "Anyone may borrow this text on a rainy day"
    [[notice]] = collect_notices(
        spark,
        [template],
        templates=[("First", template), ("Second", template)],
        cues=["borrow"],
    )
    assert notice.license == "First"
    with pytest.raises(ValueError, match="no cue"):
        find_licenses(no_docs, [("First", template)])


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_multiset(find_licenses(odd_docs)) == Counter(
        (doc_id, (), ()) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_licenses(no_docs).collect() == []


def test_finds_all_verbatim_notices_in_sample_corpus(spark, corpus_folder, corpus):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    templates = [(name, normalize(template)) for name, template in TEMPLATES]
    texts = {doc_id: normalize(text) for doc_id, text in corpus}
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, template in templates
        if template in text
    }
    rows = queries.license_notices(spark, corpus_folder).collect()
    assert expected
    assert len(rows) == len(corpus)
    verbatim_matches = {
        (row.doc_id, notice.license)
        for row in rows
        for notice in row.notices
        if not notice.differences
    }
    assert verbatim_matches == expected
