"""Sliding-window counts on watermarked streams."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from clickrank.functions.epoch import format_interval, to_millis, period_start_ms
from clickrank.operators.hits import Hits
from clickrank.operators.ranking import rank_runs
from clickrank.operators.windows import (
    FIRST_WINDOW,
    LAST_WINDOW,
    WINDOW_END,
    SlidingWindow,
    merge_spans,
    explode_spans,
)
from clickrank.streaming.bundles import BUNDLE_COL, bundle_events, unbundle_events


def filter_after_watermark(events: DataFrame, condition: Column) -> DataFrame:
    """Filter a watermarked stream so that filtered-out rows still advance the watermark.

    The optimizer pushes a predicate below the watermark unless it references the event-time column.
    """
    return events.filter(when(condition, col("ts")).isNotNull())


@dataclass(frozen=True)
class WindowCounter:
    """Counts ``hits`` in Spark's state store and emits each window once, after it closes.

    ``closed`` is the streaming stage. It emits all counts for a window in the same micro-batch, so ``counts`` and
    ``ranking`` can use the regular batch operators, and a window's keys are never collected into a single row.

    By default, each open window stores its per-key counts in bundles, and a late event still counts toward any of its
    windows that remain open. With ``release_every``, all windows that start in the same period close when the last one
    does. State then holds one row per key and span instead of a copy for each window.

    Events with the same key, event time and ``identity`` columns are counted once. Deduplication runs before windowing
    and costs one state row per event, which is evicted when the event's last window closes.
    """

    hits: Hits
    window: SlidingWindow
    release_every: timedelta | None = None
    identity: Sequence[str] = ()

    @property
    def period(self) -> timedelta:
        """The interval between emissions: ``release_every`` as a whole number of slides."""
        return self.window.whole_slides(self.release_every)

    def closed(self, events: DataFrame) -> DataFrame:
        """Aggregate a watermarked stream into an append stream of closed windows, for ``counts`` or ``ranking``."""
        window, key = self.window, self.hits.key
        hits = filter_after_watermark(events, self.hits.condition())
        if self.is_bundled:
            return _aggregate_bundles_by_window(
                bundle_events(
                    hits.select(key, "ts", *window.span()),
                    shared=[FIRST_WINDOW, LAST_WINDOW],
                ),
                window,
            )
        window_col = F.window(
            "ts",
            format_interval(window.reach(self.period)),
            format_interval(self.period),
        )
        first_window = window.last_started_by(unix_millis("window.start"))
        last_window = first_window + (window.slides_in(self.period) - 1)
        state_key = [window_col, key]
        if self.period > window.slide:
            state_key += [FIRST_WINDOW, LAST_WINDOW]
            first_window = greatest(FIRST_WINDOW, first_window)
            last_window = least(LAST_WINDOW, last_window)
        return (
            (self._without_repeats(hits) if self.identity else hits)
            .select("*", *window.span())
            .groupBy(*state_key)
            .count()
            .select(
                key,
                first_window.alias(FIRST_WINDOW),
                last_window.alias(LAST_WINDOW),
                col("count").alias("cnt"),
            )
        )

    def counts(self, batch_df: DataFrame) -> DataFrame:
        """Return the key, ``window_end_ms`` and ``cnt`` for every window in a micro-batch from ``closed``."""
        return explode_spans(self._runs(batch_df), self.window).select(
            self.hits.key, WINDOW_END, "cnt"
        )

    def ranking(self, batch_df: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` keys for every window in a micro-batch from ``closed``."""
        return rank_runs(self._runs(batch_df), self.hits.key, self.window, n)

    @property
    def is_bundled(self) -> bool:
        """Whether state is stored as bundles, whose rows are summed regardless of which partition holds them."""
        # Deduplication shuffles the hits, after which they cannot be bundled.
        return self.period == self.window.slide and not self.identity

    def _without_repeats(self, hits: DataFrame) -> DataFrame:
        # Spark drops late rows and evicts state based on the column with event-time metadata. During deduplication,
        # move that metadata to the close time of the hit's last window, so a late hit still reaches its open windows.
        event_time_metadata = hits.schema["ts"].metadata
        closes_ms = period_start_ms(unix_millis("ts"), self.period) + to_millis(
            self.window.reach(self.period)
        )
        closes_at = timestamp_millis(closes_ms).alias(
            "closes_at", metadata=event_time_metadata
        )
        dedup_keys_df = hits.select(
            self.hits.key, *self.identity, unix_micros("ts").alias("time_us"), closes_at
        )
        ts = timestamp_micros("time_us").alias("ts", metadata=event_time_metadata)
        return dedup_keys_df.distinct().select(self.hits.key, ts)

    def _runs(self, batch_df: DataFrame) -> DataFrame:
        if self.is_bundled:
            return merge_spans(_unbundle_to_spans(batch_df), [self.hits.key])
        return (
            merge_spans(batch_df, [self.hits.key])
            if self.period > self.window.slide
            else batch_df
        )


def _aggregate_bundles_by_window(
    bundles: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Return an append stream of bundle counts (``copies``), with one row per bundle and closed window (``number``).

    Bundles are shuffled before being exploded into their windows. In a job that declares its state additive, a bundle's
    rows stay in one partition, where ``_unbundle_to_spans`` partially aggregates them before its own shuffle.
    """
    # ``F.window`` loses the output partitioning, whereas ``explode`` preserves it.
    end_ms = window.end_ms(col("number"))
    bounds = struct(
        timestamp_millis(end_ms - to_millis(window.size)), timestamp_millis(end_ms)
    )
    # The event-time metadata makes a window close when the watermark reaches its end.
    window_col = bounds.cast("struct<start:timestamp,end:timestamp>").alias(
        "window", metadata=bundles.schema["ts"].metadata
    )
    return (
        bundles.repartition(FIRST_WINDOW, LAST_WINDOW, BUNDLE_COL)
        .withColumn("number", explode(sequence(FIRST_WINDOW, LAST_WINDOW)))
        .select(window_col, FIRST_WINDOW, LAST_WINDOW, BUNDLE_COL)
        .groupBy("window", FIRST_WINDOW, LAST_WINDOW, BUNDLE_COL)
        .agg(count("*").alias("copies"))
        .withColumn("number", window.ending_at(unix_millis("window.end")))
        .select(
            struct(FIRST_WINDOW, LAST_WINDOW).alias("span"),
            BUNDLE_COL,
            "copies",
            "number",
        )
    )


def _unbundle_to_spans(batch_df: DataFrame) -> DataFrame:
    """Return per-key spans, unpacking each bundle once for all of its windows that closed in this micro-batch.

    A late copy of a bundle only misses windows that closed in earlier micro-batches, so its windows within a micro-batch
    have the same total ``copies``. That total may be split across rows if the stream was repartitioned between runs.
    """
    first_window = F.min("number")
    last_window = F.max("number")
    copies = call_function("div", F.sum("copies"), last_window - first_window + 1)
    bundles = batch_df.groupBy("span", BUNDLE_COL).agg(
        copies.alias("copies"),
        first_window.alias(FIRST_WINDOW),
        last_window.alias(LAST_WINDOW),
    )
    return (
        unbundle_events(bundles.drop("span"))
        .withColumn("cnt", col("cnt") * col("copies"))
        .drop("copies")
    )
