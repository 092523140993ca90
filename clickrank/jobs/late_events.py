"""Windowed counts with a side output for late events.

Spark's windowed aggregation drops late rows without exposing them. These jobs therefore split each micro-batch
themselves, and commit the finalized counts, late events and open-window counts atomically to keep them consistent.
Only open windows are kept as state, which also makes a batch spanning many hours several times cheaper to aggregate.

Lateness is evaluated against the watermark from the preceding micro-batches. A late event is still counted in any of
its windows that remain open.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_millis

from clickrank.functions.epoch import to_millis
from clickrank.jobs.leaderboards import ACCESS_DELAY, BEHAVIOR_DELAY
from clickrank.operators.hits import ITEM_VIEWS, PAGE_REQUESTS, Hits
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    LAST_WINDOW,
    SlidingWindow,
    count_spans,
    merge_spans,
    explode_spans,
    window_counts,
)
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.storage.versions import VERSION_COL, Version
from clickrank.storage.workspace import materialize
from clickrank.streaming.job import CATCH_UP, StreamJob, StreamOptions


class CountsWithLateEvents(NamedTuple):
    """The ``counts`` of closed windows, and the ``late`` events excluded from at least one of those windows."""

    counts: DataFrame
    late: DataFrame


def count_items_keeping_late(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    delay: timedelta = BEHAVIOR_DELAY,
    options: StreamOptions = CATCH_UP,
) -> CountsWithLateEvents:
    """Count views per item and window, writing views that missed a closed window to a side output."""
    events = BEHAVIOR_EVENTS.stream(spark, input_folder, options.batch_limit)
    return _count_with_late_events(
        StreamJob(spark, output_folder, options), events, ITEM_VIEWS, window, delay
    )


def count_pages_keeping_late(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    delay: timedelta = ACCESS_DELAY,
    options: StreamOptions = CATCH_UP,
) -> CountsWithLateEvents:
    """Count requests per URL and window, writing requests that missed a closed window to a side output."""
    requests = ACCESS_EVENTS.stream(spark, input_folder, options.batch_limit)
    return _count_with_late_events(
        StreamJob(spark, output_folder, options), requests, PAGE_REQUESTS, window, delay
    )


def _count_with_late_events(
    job: StreamJob,
    events: DataFrame,
    hits: Hits,
    window: SlidingWindow,
    delay: timedelta,
) -> CountsWithLateEvents:
    job.require_unchanged(key=hits.key, size=window.size, slide=window.slide)
    store, keys = job.store("deliveries"), [hits.key]

    def process_batch(batch: DataFrame, version: Version) -> None:
        old_watermark = _collect_scalar(
            store.latest("watermark_ms BIGINT", "watermark")
        )
        watermark_expr = greatest(
            F.max(unix_millis("ts")) - to_millis(delay), old_watermark
        ).alias("watermark_ms")
        new_watermark = _collect_scalar(
            materialize(batch.agg(watermark_expr), version.table("watermark"))
        )

        _find_late_events(hits.of(batch), old_watermark, window).write.parquet(
            version.table("late")
        )
        new_spans = _clip_to_open_windows(
            count_spans(hits.of(batch), keys, window), old_watermark, window
        )
        spans = new_spans.unionByName(store.latest(new_spans.schema, "open"))
        explode_spans(
            merge_spans(_clip_to_closed_windows(spans, new_watermark, window), keys),
            window,
        ).write.parquet(version.table("counts"))
        merge_spans(
            _clip_to_open_windows(spans, new_watermark, window), keys
        ).write.parquet(version.table("open"))

    job.commit_batches("deliveries", job.timed(events), process_batch)
    job.run()
    counts = store.appended(window_counts(events, keys, window).schema, "counts")
    late_events = store.appended(
        _find_late_events(events, lit(None).cast("bigint"), window).schema, "late"
    )
    return CountsWithLateEvents(counts.drop(VERSION_COL), late_events.drop(VERSION_COL))


def _collect_scalar(df: DataFrame) -> Column:
    row = df.first()
    return lit(row[0] if row else None).cast("bigint")


def _find_late_events(
    events: DataFrame, watermark_ms: Column, window: SlidingWindow
) -> DataFrame:
    return (
        events.select("*", *window.span())
        .withColumns(
            {
                "watermark_ms": watermark_ms,
                "missed_window_cnt": window.closed_in_span(watermark_ms),
            }
        )
        .filter(col("missed_window_cnt") > 0)
        .drop(FIRST_WINDOW, LAST_WINDOW)
    )


def _clip_to_closed_windows(
    spans: DataFrame, watermark_ms: Column, window: SlidingWindow
) -> DataFrame:
    last_closed = col(FIRST_WINDOW) + window.closed_in_span(watermark_ms) - 1
    return spans.withColumn(LAST_WINDOW, last_closed).filter(
        col(FIRST_WINDOW) <= col(LAST_WINDOW)
    )


def _clip_to_open_windows(
    spans: DataFrame, watermark_ms: Column, window: SlidingWindow
) -> DataFrame:
    first_open = col(FIRST_WINDOW) + window.closed_in_span(watermark_ms)
    return spans.withColumn(FIRST_WINDOW, first_open).filter(
        col(FIRST_WINDOW) <= col(LAST_WINDOW)
    )
