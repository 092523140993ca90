"""Sliding event-time window aggregations that avoid duplicating each event per window.

The window with index ``n`` starts ``n`` slides after the epoch. An event's windows are consecutive, so they are stored
as a *span*: the inclusive range from ``first_window`` to ``last_window``. Counting takes three steps:

1. ``count_spans`` counts events by key and span. Partial aggregation before the shuffle reduces even the hottest key
   to one or two rows per slide.
2. ``merge_spans`` merges a key's overlapping spans into *runs*: disjoint spans over which its total is constant.
3. ``explode_spans`` expands each run to one row per window. Rankings prune most runs before this step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from clickrank.functions.epoch import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    to_millis,
    period_number,
)

FIRST_WINDOW = "first_window"
LAST_WINDOW = "last_window"
WINDOW_END = "window_end_ms"


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open, epoch-aligned windows of length ``size`` starting every ``slide``. Equal values give tumbling windows."""

    size: timedelta = HOUR
    slide: timedelta = 5 * MINUTE

    def __post_init__(self):
        if not 0 < to_millis(self.slide) <= to_millis(self.size):
            raise ValueError(
                "a window's slide must be positive and no longer than its size"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return math.ceil(self.size / self.slide)

    def slides_in(self, duration: timedelta) -> int:
        """Return the number of whole slides in ``duration``, with a minimum of one."""
        return max(1, duration // self.slide)

    def whole_slides(self, duration: timedelta | None) -> timedelta:
        """Round ``duration`` down to a multiple of the slide, with a minimum of one slide."""
        return self.slides_in(duration or self.slide) * self.slide

    def reach(self, period: timedelta) -> timedelta:
        """Return the duration covered by all windows that start within ``period``, a multiple of the slide."""
        return self.size + period - self.slide

    def first_ending_after(self, time_ms: Column) -> Column:
        """Return the index of the earliest window that ends after ``time_ms``."""
        return period_number(time_ms - to_millis(self.size), self.slide) + 1

    def last_started_by(self, time_ms: Column) -> Column:
        """Return the index of the latest window that starts at or before ``time_ms``."""
        return period_number(time_ms, self.slide)

    def end_ms(self, window_index: Column) -> Column:
        """Return a window's end time in epoch milliseconds."""
        return window_index * to_millis(self.slide) + to_millis(self.size)

    def ending_at(self, end_ms: Column) -> Column:
        """Return the index of the window that ends at ``end_ms``."""
        return self.last_started_by(end_ms - to_millis(self.size))

    def day_of(self, window_index: Column) -> Column:
        """Return the index of a window's roughly day-long block, used to partition stored tables."""
        return floor_div(window_index, self.slides_in(DAY))

    def closed_in_span(self, watermark_ms: Column) -> Column:
        """Count the windows in a row's span that end at or before the watermark, or return 0 if the watermark is null."""
        num_closed = least(
            col(LAST_WINDOW) + 1, self.first_ending_after(watermark_ms)
        ) - col(FIRST_WINDOW)
        return when(watermark_ms.isNotNull() & (num_closed > 0), num_closed).otherwise(
            0
        )

    def span(self, time_ms: Column | None = None) -> list[Column]:
        """Return the indexes of the first and last windows containing ``time_ms``, which defaults to the ``ts`` column."""
        time_ms = unix_millis("ts") if time_ms is None else time_ms
        return [
            self.first_ending_after(time_ms).alias(FIRST_WINDOW),
            self.last_started_by(time_ms).alias(LAST_WINDOW),
        ]


DEFAULT_WINDOW = SlidingWindow()


def window_counts(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return ``keys``, ``window_end_ms`` and ``cnt`` for every key and window with at least one event."""
    return explode_spans(count_runs(events, keys, window), window).select(
        *keys, WINDOW_END, "cnt"
    )


def count_runs(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return each key's runs of windows with a constant event count ``cnt``. Tumbling window spans need no merging."""
    spans = count_spans(events, keys, window)
    return spans if window.overlap == 1 else merge_spans(spans, keys)


def count_spans(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Count events by key and span, as ``cnt``."""
    return events.groupBy(*keys, *window.span()).agg(count("*").alias("cnt"))


def sum_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum ``measures`` by key and span."""
    return spans.groupBy(*keys, FIRST_WINDOW, LAST_WINDOW).agg(*_sum_measures(measures))


def distinct_spans(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Return spans whose ``cnt`` sums, per window, to the exact count of distinct non-null ``distinct_col`` values."""
    return (
        _build_member_spans(
            events.filter(isnotnull(distinct_col)), keys, distinct_col, window
        )
        .filter(col("first_new") <= col(LAST_WINDOW))
        .groupBy(*keys, col("first_new").alias(FIRST_WINDOW), LAST_WINDOW)
        .agg(count("*").alias("cnt"))
    )


def count_distinct_spans(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Compute ``count_spans`` as ``cnt`` and ``distinct_spans`` as ``distinct_cnt`` in a single pass over the events."""
    zero = lit(0).cast("bigint")
    event_count_row = struct(col(FIRST_WINDOW), col("cnt"), zero.alias("distinct_cnt"))
    distinct_count_row = struct(
        col("first_new").alias(FIRST_WINDOW),
        zero.alias("cnt"),
        isnotnull(distinct_col).cast("bigint").alias("distinct_cnt"),
    )
    return (
        _build_member_spans(events, keys, distinct_col, window)
        .select(*keys, LAST_WINDOW, inline(array(event_count_row, distinct_count_row)))
        .filter(col(FIRST_WINDOW) <= col(LAST_WINDOW))
        .groupBy(*keys, FIRST_WINDOW, LAST_WINDOW)
        .agg(*_sum_measures(["cnt", "distinct_cnt"]))
    )


def _build_member_spans(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Return spans per key and ``distinct_col`` value, with ``first_new``: the first window not in the previous span.

    Counting from ``first_new`` counts each value once per window. No set of values is collected, and the data is also
    partitioned by ``distinct_col``, so a hot key does not cause skew.
    """
    prev_last_window = lag(LAST_WINDOW).over(
        Window.partitionBy(*keys, distinct_col).orderBy(LAST_WINDOW, FIRST_WINDOW)
    )
    spans = count_spans(events, [*keys, distinct_col], window)
    return spans.withColumn(
        "first_new", greatest(col(FIRST_WINDOW), prev_last_window + 1)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Merge each key's spans into disjoint runs, summing ``measures`` where they overlap and dropping all-zero runs.

    Each span emits a delta at its first window and the negated delta after its last, so one running sum over the
    deltas gives every total. The cost is independent of the window overlap.
    """
    start_delta = struct(col(FIRST_WINDOW), *measures)
    end_delta = struct(
        (col(LAST_WINDOW) + 1).alias(FIRST_WINDOW),
        *((-col(name)).alias(name) for name in measures),
    )
    order_spec = Window.partitionBy(*keys).orderBy(FIRST_WINDOW)
    running_sum_spec = order_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.repartition(*keys)
        .select(*keys, inline(array(start_delta, end_delta)))
        .select(
            *keys,
            FIRST_WINDOW,
            (lead(FIRST_WINDOW).over(order_spec) - 1).alias(LAST_WINDOW),
            *(F.sum(name).over(running_sum_spec).alias(name) for name in measures),
        )
        # When several deltas share a window, only the last row has the full total; the others produce empty runs.
        .filter(
            (col(FIRST_WINDOW) <= col(LAST_WINDOW))
            & reduce(or_, (col(name) != 0 for name in measures))
        )
    )


def split_spans(spans: DataFrame, block_size: int) -> DataFrame:
    """Split spans so that each lies within one aligned block of ``block_size`` windows."""
    block_indexes = sequence(
        floor_div(col(FIRST_WINDOW), block_size),
        floor_div(col(LAST_WINDOW), block_size),
    )
    block_start = col("block") * block_size
    return (
        spans.withColumn("block", explode(block_indexes))
        .withColumns(
            {
                FIRST_WINDOW: greatest(col(FIRST_WINDOW), block_start),
                LAST_WINDOW: least(col(LAST_WINDOW), block_start + (block_size - 1)),
            }
        )
        .drop("block")
    )


def explode_spans(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each span into one row per window, replacing the span columns with ``window_end_ms``."""
    return (
        spans.withColumn("number", explode(sequence(FIRST_WINDOW, LAST_WINDOW)))
        .withColumn(WINDOW_END, window.end_ms(col("number")))
        .drop("number", FIRST_WINDOW, LAST_WINDOW)
    )


def sum_by_window(
    spans: DataFrame,
    measures: Sequence[str],
    window: SlidingWindow,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` across all keys, grouped by window and the ``by`` columns."""
    return (
        explode_spans(sum_spans(spans, by, measures), window)
        .groupBy(*by, WINDOW_END)
        .agg(*_sum_measures(measures))
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]
