"""Detect and remove benchmark contamination in a training corpus.

Benchmark items are compiled into a suffix automaton, which scans each document's words in a single pass. The corpus is
never shuffled. Words are runs of ASCII letters, digits and non-ASCII characters, compared after lowercasing A-Z.

A benchmark has the columns ``item_id`` and ``text``. Items without words match nothing, and duplicate items count once.
Matches against an item with a null id count as contamination but are omitted from ``item_ids``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, struct

from clickrank.llm.batches import map_values
from clickrank.llm.columns import encode_utf8, row_struct
from clickrank.llm.passages import stream_words
from clickrank.llm.suffix_automaton import WindowAutomaton
from clickrank.storage.workspace import materialize

_NORMALISE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD_MASK_TABLE = bytes(byte if byte == ord(" ") else ord("x") for byte in range(256))
_WORD_REGEX = re.compile(rb"[^ ]+")
_FINDINGS_SCHEMA = "struct<n_words: long, spans: array<struct<start: long, end: long>>, item_ids: array<string>, rest: binary>"


@dataclass(frozen=True)
class ContaminationLimits:
    """Overlap thresholds and the memory limit for contamination detection."""

    window: int = 10
    """Length of the word n-grams that count as contamination. Shorter items must match in full."""
    max_coverage: float = 0.5
    """A document is dropped if more than this fraction of its words are contaminated."""
    block_words: int = 300_000
    """Maximum benchmark words per automaton, at about 500 bytes each. Each extra block adds a pass over the corpus."""

    def __post_init__(self):
        if self.window < 1 or self.block_words < 1:
            raise ValueError("window and block_words must be positive")


DEFAULT_LIMITS = ContaminationLimits()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: ContaminationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report contamination for every input row, including duplicates and rows with null ids.

    ``spans`` lists the contaminated word ranges, with exclusive ends. They cover ``n_hit`` of the ``n_words`` words.
    ``item_ids`` lists the matching benchmark items, sorted as strings. ``clean_text`` is the text with the spans
    removed, and ``kept`` is true if the row is within the coverage limit. Null or empty text has no words and is kept.
    """
    scanned_docs = _scan_documents(docs.select("doc_id", "text"), benchmark, limits)
    return scanned_docs.select(
        "doc.doc_id", "n_words", "n_hit", "spans", "item_ids", "clean_text", "kept"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, limits: ContaminationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Drop rows over the coverage limit and remove contaminated spans from ``text``, leaving all else unchanged."""
    retained_docs = _scan_documents(docs, benchmark, limits).filter("kept")
    return retained_docs.select(
        col("doc").withField("text", col("clean_text")).alias("doc")
    ).select("doc.*")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    df = docs.select(
        row_struct().alias("doc"), lit(None).cast(_FINDINGS_SCHEMA).alias("found")
    )
    scan_state = struct(
        encode_utf8("doc.text").alias("text"), "found.spans", "found.item_ids"
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, limits)):
        if block_index:
            # Materialize between passes so that a task never holds multiple automata in memory.
            df = materialize(df)
        automaton = WindowAutomaton(items, limits.window)
        df = df.withColumn(
            "found",
            map_values(scan_state, partial(_add_findings, automaton), _FINDINGS_SCHEMA),
        )

    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return df.select("doc", "found.*", n_hit.alias("n_hit")).withColumns(
        {
            "clean_text": coalesce(col("rest").cast("string"), "doc.text"),
            "kept": col("n_hit") <= col("n_words") * limits.max_coverage,
        }
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, limits: ContaminationLimits
) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Yield at least one block of items. Oversized items are split into overlapping chunks so no n-gram is lost."""
    block, remaining_capacity = [], limits.block_words
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), encode_utf8()
    ).toLocalIterator():
        words = bytes(text).translate(_NORMALISE_TABLE).split()
        for start in range(
            0, max(len(words) - limits.window + 1, 1), limits.block_words
        ):
            chunk = words[start : start + limits.block_words + limits.window - 1]
            if block and len(chunk) > remaining_capacity:
                yield block
                block, remaining_capacity = [], limits.block_words
            block.append((item_id, chunk))
            remaining_capacity -= max(len(chunk), 1)
    yield block


def _add_findings(automaton: WindowAutomaton, so_far: dict) -> tuple:
    normalised = so_far["text"].translate(_NORMALISE_TABLE)
    matches = [(span["start"], span["end"]) for span in so_far["spans"] or ()]
    item_id_sets = {frozenset(so_far["item_ids"] or ())}
    for start, end, item_ids in automaton.occurrences(stream_words(normalised)):
        matches.append((start, end))
        item_id_sets.add(item_ids)
    spans = _merge_overlapping_spans(matches)
    clean_text = _remove_spans(so_far["text"], normalised, spans) if spans else None
    n_words = (b" " + normalised).translate(_WORD_MASK_TABLE).count(b" x")
    return n_words, spans, sorted(set().union(*item_id_sets) - {None}), clean_text


def _merge_overlapping_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, normalised: bytes, spans: list[tuple[int, int]]
) -> bytes:
    boundary_words = {index for start, end in spans for index in (start, end - 1)}
    byte_spans = {
        index: word.span()
        for index, word in enumerate(_WORD_REGEX.finditer(normalised))
        if index in boundary_words
    }
    offsets = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (byte_spans[start][0], byte_spans[end - 1][1])
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
