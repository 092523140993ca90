"""Shared test corpora and brute-force reference implementations of the corpus operators."""

import base64
import functools
import hashlib
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql.functions import lit

from clickrank.llm.byte_pairs import SPLIT_PATTERN
from clickrank.llm.queries import BYTE_VOCABULARY
from clickrank.llm.tokenizing import vocabulary_path

LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(40_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (4, "A row that is repeated"),
    (4, "A row that is repeated"),
    (4, "Another text under the same id"),
    (5, "a ROW that is REPEATED"),
    (None, "An anonymous twin"),
    (6, "An anonymous twin"),
    (None, "Nobody else says this"),
    (
        7,
        "École ÉCOLE İstanbul ΟΔΟΣ 東京 😀 e\u0301\u00a0\u2003x\x00\x1f it's <|endoftext|>",
    ),
    (
        8,
        "école école İstanbul ΟΔΟΣ 東京 😀 e\u0301\u00a0\u2003x\x00\x1f it's <|endoftext|>",
    ),
    (9, "1234 !!! 5678"),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, LONG_TEXT + "s"),
]

# Column names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "carried content count doc file fingerprint found ids kept key lines matches range rejected row run score "
    "shard slot start trip verdict _metadata"
).split() + ["a.b c"]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (id, text) rows, with null labels and extra columns to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    nulls = pa.nulls(len(rows), pa.string())
    columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), nulls, nulls]
    table = pa.table(columns, ["doc_id", "text", "lang", "source"])
    return spark.createDataFrame(table).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, converting arrays to tuples as well."""
    return Counter(
        map(_to_hashable, (df.select(*columns) if columns else df).collect())
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_filtered_rows(result_df, input_df, expected_rows):
    """Assert that a filter returned exactly the expected (id, text) rows and left all other columns unchanged."""
    assert result_df.columns == input_df.columns
    assert collect_multiset(result_df) == Counter(
        (*row, None, None, *["mine"] * len(CONFLICTING_COLUMN_NAMES))
        for row in expected_rows
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@functools.cache
def library_encoding(name=BYTE_VOCABULARY):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_contamination(texts, benchmark_items, ngram_size=10):
    """Yield the word count, contaminated word positions and sorted matching benchmark item ids for each text."""

    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := split_words(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(split_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_groups(values, max_distance=3):
    """Return the connected components formed by linking values within Hamming distance ``max_distance``."""
    unvisited, groups = set(values), set()
    while unvisited:
        group = [unvisited.pop()]
        for value in group:
            neighbors = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.add(frozenset(group))
    return groups


def near_duplicate_groups(rows):
    """Group (id, text) rows into SimHash clusters, each sorted by ascending id with nulls last."""
    by_fingerprint = defaultdict(list)
    for row in rows:
        by_fingerprint[fingerprint(row[1])].append(row)
    groups = (
        [row for value in group for row in by_fingerprint[value]]
        for group in hamming_groups(by_fingerprint)
    )
    return [sorted(group, key=lambda row: (row[0] is None, row[0])) for group in groups]
