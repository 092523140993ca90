"""Incremental loading of log files into a table of item counts per window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.functions.epoch import DAY
from clickrank.operators.hits import ITEM_VIEWS
from clickrank.operators.joins import join_materialized_lookup
from clickrank.operators.parsing import OnMalformed, parse_behavior_lines
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    LAST_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_distinct_spans,
    merge_spans,
    explode_spans,
    split_spans,
    sum_spans,
)
from clickrank.sources.logs import read_lines, list_new_files
from clickrank.storage.settings import require_unchanged
from clickrank.storage.versions import VersionedFolder
from clickrank.storage.workspace import materialize, scratch_space

_SPANS_SCHEMA = f"item_id BIGINT, {FIRST_WINDOW} BIGINT, {LAST_WINDOW} BIGINT, cnt BIGINT, file_cnt BIGINT"
_MEASURES = ["cnt", "file_cnt"]


def add_folder_to_counts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    on_malformed: OnMalformed = OnMalformed.QUARANTINE,
) -> DataFrame:
    """Merge a folder's new behavior log files into the stored window counts, without reading already loaded files."""
    for files in list_new_files(
        spark, input_folder, read_loaded_files(spark, output_folder)
    ):
        counts = merge_files_into_counts(
            read_lines(spark, files), output_folder, window, on_malformed
        )
    return counts


def merge_files_into_counts(
    lines: DataFrame,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    on_malformed: OnMalformed = OnMalformed.QUARANTINE,
) -> DataFrame:
    """Merge the views from (``file_name``, ``line``) rows into the stored counts, skipping already loaded files.

    Counts are stored as window spans, so write volume scales with the new files rather than with the daily partitions
    they affect. The counts, the list of loaded files and the quarantined lines are committed atomically, so a failed
    run changes nothing. Returns the full table: ``cnt`` views from ``file_cnt`` files for each item and window.
    """
    spark = lines.sparkSession
    require_unchanged(spark, output_folder, size=window.size, slide=window.slide)
    store = VersionedFolder(spark, output_folder)
    new_files = (
        lines.select("file_name")
        .distinct()
        .join(read_loaded_files(spark, output_folder), "file_name", "left_anti")
    )

    with scratch_space(spark, "new-counts"), store.commit() as version:
        new_lines = join_materialized_lookup(
            lines,
            materialize(new_files, version.table("files")),
            ["file_name"],
            "left_semi",
        )
        parsed = parse_behavior_lines(
            new_lines, strict=on_malformed == OnMalformed.FAIL
        )
        if on_malformed == OnMalformed.QUARANTINE:
            parsed.rejects.write.parquet(version.table("quarantine"))

        spans = count_distinct_spans(
            ITEM_VIEWS.of(parsed.events), ["item_id"], "file_name", window
        )
        new_spans = materialize(
            split_spans(spans, window.slides_in(DAY)).withColumnRenamed(
                "distinct_cnt", "file_cnt"
            )
        )
        combine_fn = partial(sum_spans, keys=["item_id"], measures=_MEASURES)
        store.add_to_parts(
            version, "counts", new_spans, window.day_of(col(FIRST_WINDOW)), combine_fn
        )
    merged_spans = merge_spans(
        store.current(_SPANS_SCHEMA, "counts"), ["item_id"], _MEASURES
    )
    return explode_spans(merged_spans, window).select("item_id", WINDOW_END, *_MEASURES)


def read_loaded_files(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the ``file_name`` of every loaded file and the ``version`` that loaded it."""
    return VersionedFolder(spark, output_folder).appended("file_name STRING", "files")
