"""Corpus-wide deduplication of exact and near-duplicate lines.

Two lines are within edit distance k if and only if deleting characters from each makes them equal, where a substitution
is a deletion on both sides that leaves a marker. Each line's deletion variants are hashed and used as join keys. A line
is compared only with the earliest lines that share its variants, never with all of them.

A line has twice as many variants as characters, so two lossless filters run first. Exact duplicates are reduced to
their first occurrence. Then, since k edits leave one of k + 1 segments intact, a line that shares no segment with
another has no near-duplicate and emits no variants (Li et al., "Pass-Join", 2011).
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from clickrank.llm.batches import map_values
from clickrank.llm.ranges import shuffle_partitions
from clickrank.operators.joins import join_lookup, join_materialized_lookup
from clickrank.storage.workspace import materialize, stores_only_result

_DOCUMENT_KEY = ["doc_order", "doc_hash"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
_LINE_HASH_KEY = ["hash_a", "hash_b"]
_VARIANTS_SCHEMA = (
    "doc_order long, doc_hash long, line_no int, variant long, deleted long, spare long"
)
_VARIANTS_PER_BATCH = 100_000

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_EDIT_MARKER = 0x200000


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines`` (zero-based) for each input row.

    A line is removed if any earlier line is within ``max_edits`` code point insertions, deletions or substitutions.
    Lines are split on line feeds and ordered by ``doc_id`` and position. Blank lines are kept and never match. Null
    text stays null and has no lines. Null ids sort last, and texts with the same id are ordered by hash. Rows with the
    same id and text are treated as one document and get the same result.

    Each extra edit multiplies the variant count by about the line length, so use more than one only for short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    documents = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit((1 << 63) - 1)).alias("doc_order"),
        xxhash64("doc_id", "text").alias("doc_hash"),
        split("text", "\n").alias("lines"),
    )
    annotated_docs = join_materialized_lookup(
        documents, _find_duplicate_lines(documents, max_edits), _DOCUMENT_KEY, "left"
    )
    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    retained_indices = array_except(
        transform("lines", lambda _, line_no: line_no), removed_indices
    )
    return annotated_docs.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
        ).alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        removed_indices.alias("removed_lines"),
    )


@stores_only_result
def _find_duplicate_lines(documents: DataFrame, max_edits: int) -> DataFrame:
    lines = (
        documents.select(
            *_DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line")
        )
        .filter(col("line").rlike(r"\S"))
        .withColumns({name: xxhash64(lit(name), "line") for name in _LINE_HASH_KEY})
        .withColumn("length", F.length("line"))
    )
    occurrences = materialize(
        lines.select(
            *_LINE_POSITION_KEY,
            *_LINE_HASH_KEY,
            _segment_keys(max_edits).alias("segments"),
        )
    )

    line_stats = occurrences.groupBy(*_LINE_HASH_KEY).agg(
        F.min(struct(*_LINE_POSITION_KEY)).alias("first"), count("*").alias("copies")
    )
    exact_matches = join_lookup(
        occurrences.drop("segments"), line_stats.filter("copies > 1"), _LINE_HASH_KEY
    )
    duplicates = exact_matches.filter(
        struct(*_LINE_POSITION_KEY) > col("first")
    ).select(*_LINE_POSITION_KEY)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(lines, occurrences), max_edits
            )
        )
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )


def _segment_keys(max_edits: int) -> Column:
    """Hash the line's own segments and the substrings that could match a segment of a shorter near-duplicate."""
    keys, n_segments = [], max_edits + 1
    for length_diff in range(n_segments):
        length = col("length").cast("long") - length_diff
        for segment in range(n_segments):
            start, end = (
                floor(length * boundary / n_segments).cast("int")
                for boundary in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                keys.append(
                    xxhash64(
                        length,
                        lit(segment),
                        substring("line", start + shift + 1, end - start),
                    )
                )
    return array(*keys)


def _find_candidate_lines(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the first position and the bytes of each distinct line that may have a near-duplicate."""
    segments = occurrences.select(*_LINE_HASH_KEY, explode("segments").alias("segment"))
    shared_segments = (
        segments.groupBy("segment")
        .agg((F.min("hash_a") != F.max("hash_a")).alias("shared"))
        .filter("shared")
    )
    candidate_hashes = (
        join_lookup(segments, shared_segments, ["segment"], "left_semi")
        .select(*_LINE_HASH_KEY)
        .distinct()
    )
    return materialize(
        join_lookup(lines, candidate_hashes, _LINE_HASH_KEY, "left_semi")
        .groupBy(*_LINE_HASH_KEY)
        .agg(
            F.min(
                struct(*_LINE_POSITION_KEY, col("line").cast("binary").alias("line"))
            ).alias("first")
        )
        .select("first.*")
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return positions of the distinct ``lines`` within ``max_edits`` of an earlier line. Positions may repeat."""
    repartitioned_lines = lines.repartition(
        shuffle_partitions(lines.sparkSession), *_LINE_POSITION_KEY
    )
    variants = repartitioned_lines.mapInArrow(
        partial(_emit_variants, max_edits), _VARIANTS_SCHEMA
    )
    shared_variants = variants.groupBy("variant").count().filter("count > 1")
    occurrences = materialize(
        join_lookup(variants, shared_variants, ["variant"], "left_semi")
    )

    first_occurrences = occurrences.groupBy(
        "variant", col("deleted").alias("needed")
    ).agg(F.min(struct(*_LINE_POSITION_KEY)).alias("first"))
    candidate_pairs = (
        join_lookup(occurrences, first_occurrences, ["variant"])
        .filter(
            (col("needed") <= col("spare"))
            & (col("first") < struct(*_LINE_POSITION_KEY))
        )
        .select(*_LINE_POSITION_KEY, "first")
        .distinct()
        .join(lines, _LINE_POSITION_KEY)
        .select(
            "first.*",
            struct(*_LINE_POSITION_KEY).alias("later"),
            col("line").alias("later_line"),
        )
    )
    line_pair = array("line", "later_line")
    is_match = map_values(
        line_pair,
        lambda pair: _is_within_edit_distance(*map(_decode_line, pair), max_edits),
        "boolean",
    )
    return (
        join_materialized_lookup(candidate_pairs, lines, _LINE_POSITION_KEY)
        .filter(is_match)
        .select("later.*")
    )


def _emit_variants(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions = batch.select(_LINE_POSITION_KEY)
        buffer = []
        n_buffered = 0
        for row_index, line in enumerate(batch["line"]):
            for hashes, n_deletions, remaining_edits in _iter_variant_hashes(
                _decode_line(line.as_py()), max_edits
            ):
                buffer.append((row_index, hashes, n_deletions, remaining_edits))
                n_buffered += len(hashes)
                if n_buffered >= _VARIANTS_PER_BATCH:
                    yield _build_variant_batch(positions, buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield _build_variant_batch(positions, buffer)


def _build_variant_batch(
    positions: pa.RecordBatch, groups: list[tuple[int, np.ndarray, int, int]]
) -> pa.RecordBatch:
    row_indices, hashes, n_deletions, remaining_edits = zip(*groups)
    group_sizes = list(map(len, hashes))
    return (
        positions.take(np.repeat(row_indices, group_sizes))
        .append_column("variant", pa.array(np.concatenate(hashes).view(np.int64)))
        .append_column("deleted", pa.array(np.repeat(n_deletions, group_sizes)))
        .append_column("spare", pa.array(np.repeat(remaining_edits, group_sizes)))
    )


def _iter_variant_hashes(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield polynomial hashes of a line's variants, in groups with equal unmarked deletions and remaining edits."""
    line_codes = (
        np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(
            np.uint64
        )
        + 1
    )
    powers = np.cumprod(np.full(len(line_codes), _HASH_BASE, np.uint64))

    def apply_edits(
        codes: np.ndarray, start: int, n_deletions: int, remaining_edits: int
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        terms = codes * powers[: len(codes)]
        prefix_sums = np.cumsum(terms) - terms
        suffix_sums = terms.sum() - prefix_sums - terms
        yield np.unique(
            (prefix_sums + suffix_sums * np.uint64(_INVERSE_HASH_BASE))[start:]
        ), n_deletions + 1, remaining_edits
        yield (prefix_sums + powers[: len(codes)] * _EDIT_MARKER + suffix_sums)[
            start:
        ], n_deletions, remaining_edits
        for position in range(start, len(codes)) if remaining_edits else ():
            marked_codes = codes.copy()
            marked_codes[position] = _EDIT_MARKER
            yield from apply_edits(
                np.delete(codes, position),
                position,
                n_deletions + 1,
                remaining_edits - 1,
            )
            yield from apply_edits(
                marked_codes, position + 1, n_deletions, remaining_edits - 1
            )

    yield (line_codes * powers).sum(keepdims=True), 0, max_edits
    yield from apply_edits(line_codes, 0, 0, max_edits - 1)


def _is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, in time linear in the line length."""
    if max_edits < abs(len(left) - len(right)):
        return False
    prefix_len = len(commonprefix([left, right]))
    if prefix_len == min(len(left), len(right)):
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        _is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def _decode_line(line: bytes) -> str:
    return line.decode(errors="surrogateescape")
