"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, substring_index

from clickrank.llm import queries
from clickrank.llm.secret_scan import PATTERN_KINDS, find_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    sha256,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_regex_spans(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def scan_secrets(docs_df):
    return find_secrets(docs_df, col("source"), substring_index("source", "/", 1))


def test_spans_match_regex_reference(spark):
    rng = random.Random(3)
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", " : ", '"', "AKIA"]
    fragments += ["Q7" * 4, "0f" * 6, "abc", " ", "\n", "😀é"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (1, "token=token = hiddenvalue"),
        *[(None, "😀 secret=abcdef " * 3000)] * 2,
    ]
    actual = Counter(
        (
            doc_id,
            tuple(secret[:3] for secret in secrets if secret.kind in PATTERN_KINDS),
        )
        for doc_id, secrets in scan_secrets(make_documents_df(spark, rows)).collect()
    )
    assert actual == Counter((doc_id, find_regex_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(PATTERN_KINDS)


def test_ownership_separates_examples_from_live_credentials(spark):
    sources_by_text = {
        "token=copied-Far-9": ["ann/a", "bo/a", "cy/a"],
        "token=mine-Alone-7": [f"ann/{i}" for i in range(12)] * 2,
        "token=two-Of-us-5": ["ann/a", "bo/a"],
        "token=two-Busy-ones": [
            f"{owner}/{i}" for owner in ("ann", "bo") for i in range(5)
        ],
        "token=your_token": ["ann/a"],
        "token=no-Source-3": [None, None],
        "use Zq81mVx0TestOnly7LpRw2k": ["ann/a", "ann/b"],
        "use Ab12Cd34Ef56Gh78Ij90Kl": ["ann/a", "bo/a", "cy/a"],
    }
    rows = [
        (doc_id, text, source)
        for doc_id, text in enumerate(sources_by_text)
        for source in sources_by_text[text]
    ]
    scanned_rows = scan_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    ).collect()
    assert len(scanned_rows) == len(rows)
    verdicts = {
        (
            doc_id,
            *(
                (secret.kind, secret.n_owners, secret.n_repositories, secret.verdict)
                for secret in secrets
            ),
        )
        for doc_id, secrets in scanned_rows
    }
    assert verdicts == {
        (0, ("assign", 3, 3, "example")),
        (1, ("assign", 1, 12, "live")),
        (2, ("assign", 2, 2, "shared")),
        (3, ("assign", 2, 10, "example")),
        (4, ("assign", 1, 1, "placeholder")),
        (5, ("assign", 1, 1, "live")),
        (6, ("opaque", 1, 2, "live")),
        (7,),
    }


def test_empty_input(no_docs):
    assert scan_secrets(no_docs).collect() == []


def test_stored_corpus_matches_reference(spark, corpus_folder, corpus):
    expected = Counter()
    for doc_id, text in corpus:
        spans = find_regex_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected[
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        ] += 1
    result_df = queries.secret_spans(spark, corpus_folder)
    assert (
        collect_multiset(
            result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
