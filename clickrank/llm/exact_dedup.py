"""Sort-based exact deduplication using only built-in Spark functions.

The normalised bytes are range-partitioned on sampled boundaries and sorted within each partition. A row is a duplicate
if its bytes equal those of the previous row. Texts are shuffled once, and equality never relies on a hash.

The id is the last component of the sort key, so a large duplicate group can span as many partitions as it needs.
The first and last runs of each partition are then merged across partitions, again by comparing the full bytes.
"""

import string
from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from clickrank.llm.columns import nulls_last, null_to_empty, row_struct
from clickrank.llm.ranges import Ranges
from clickrank.operators.joins import join_lookup
from clickrank.storage.workspace import materialize

# Length of the text prefix stored in each range boundary. Texts with the same prefix are ordered by digest.
_HEAD_BYTES = 32


class KeepPolicy(StrEnum):
    """Which row to keep from each group of duplicates."""

    SMALLEST_ID = "smallest-id"
    LARGEST_ID = "largest-id"


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Uses ``lower`` for all-ASCII text, where it is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = KeepPolicy.SMALLEST_ID,
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """Return each input row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept``, and ``text_sha256``.

    Exactly one row per group is kept, even if its id is duplicated. Null text is treated as empty. A row with a null
    id is kept only if its group has no non-null id. The digest is computed on the normalised text.
    """
    groups = _group_duplicates(docs, lit(True), keep, normalise)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = KeepPolicy.SMALLEST_ID,
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Full rows pass through the sort to avoid a join."""
    return (
        _group_duplicates(docs, row_struct(), keep, normalise)
        .filter("kept")
        .select("carried.*")
    )


def _group_duplicates(
    docs: DataFrame,
    payload: Column,
    keep: KeepPolicy,
    normalise: Callable[[Column], Column],
) -> DataFrame:
    tiebreaker = (
        col("doc_id")
        if KeepPolicy(keep) == KeepPolicy.SMALLEST_ID
        else bitwise_not("doc_id")
    )
    content = normalise(null_to_empty()).cast("binary")
    ranges = Ranges.sampled(docs, struct(*_range_key(content, tiebreaker)))
    normalised_docs = docs.select(
        "doc_id", content.alias("content"), payload.alias("carried")
    )
    runs = materialize(
        _number_sorted_runs(
            normalised_docs.select("*", *_range_key(col("content"), tiebreaker)), ranges
        )
    )

    content_window = Window.partitionBy("end_content")
    merged_boundary_runs = (
        runs.filter(col("end_content").isNotNull())
        .select("range", "run", "run_id", "run_size", "end_content")
        .distinct()
        .select(
            "range",
            "run",
            F.min("range").over(content_window).alias("first_range"),
            min_by("run_id", "range").over(content_window).alias("first_id"),
            F.sum("run_size").over(content_window).alias("total_size"),
        )
    )
    return join_lookup(
        runs, merged_boundary_runs, ["range", "run"], "left"
    ).withColumns(
        {
            "keep_id": coalesce("first_id", "run_id"),
            "group_size": coalesce("total_size", "run_size"),
            "kept": col("starts_run")
            & (coalesce("first_range", "range") == col("range")),
        }
    )


def _range_key(content: Column, tiebreaker: Column) -> list[Column]:
    return [
        substring(content, 1, _HEAD_BYTES).alias("head"),
        sha2(content, 256).alias("text_sha256"),
        nulls_last(tiebreaker).alias("preference"),
    ]


def _number_sorted_runs(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Number the runs of equal ``content`` in each range partition. Only its first and last rows keep their content."""
    partition_key = struct("head", "text_sha256", "preference")
    range_window = Window.partitionBy("range").orderBy(
        "head", "text_sha256", "content", "preference"
    )
    is_boundary = lag(lit(False), default=True).over(range_window) | lead(
        lit(False), default=True
    ).over(range_window)
    numbered_rows = (
        df.withColumn("range", ranges.of(partition_key))
        .repartitionById(ranges.count, "range")
        .withColumns(
            {
                "starts_run": ~lag("content")
                .over(range_window)
                .eqNullSafe(col("content")),
                "is_end": is_boundary,
            }
        )
        .withColumn(
            "run",
            count_if("starts_run").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .select(
            "doc_id",
            "text_sha256",
            "range",
            "run",
            "starts_run",
            when(col("is_end"), col("content")).alias("end_content"),
            when(col("starts_run"), col("carried")).alias("carried"),
        )
    )
    run_window = Window.partitionBy("range", "run")
    first_id = F.max(when(col("starts_run"), col("doc_id")))
    return numbered_rows.withColumns(
        {"run_id": first_id.over(run_window), "run_size": count("*").over(run_window)}
    )
