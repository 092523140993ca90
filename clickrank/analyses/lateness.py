"""Metrics for out-of-order events and the late data that a streaming watermark would drop."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from clickrank.functions.epoch import (
    HOUR,
    SECOND,
    floor_div,
    to_millis,
    period_start_ms,
)
from clickrank.operators.hits import Hits, filter_not_null
from clickrank.operators.joins import join_lookup
from clickrank.operators.ordered import with_preceding_max
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    LAST_WINDOW,
    SlidingWindow,
)
from clickrank.storage.workspace import materialize, stores_only_result

CANDIDATE_DELAYS = tuple(seconds * SECOND for seconds in (0, 10, 60, 300, 3600))

_CHUNK_LINES = 100_000
_CHUNK_MICROSECONDS = 10_000_000


@stores_only_result
def order_audit(events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Count out-of-order events and report their maximum lag per ``file_name``.

    An event is out of order if a row with a smaller ``line_no`` has a later timestamp. ``missed_window_cnt`` counts
    the events for which such a row had already closed at least one of their windows.
    """
    # Materialize the timestamps: they are read twice and are much smaller than the raw lines.
    event_times = materialize(
        events.select("file_name", "line_no", unix_millis("ts").alias("time_ms"))
    )
    chunk = floor_div(col("line_no"), _CHUNK_LINES)
    lag_ms = greatest(col("clock_ms") - col("time_ms"), lit(0))
    return (
        with_preceding_max(
            event_times, ["file_name"], "line_no", chunk, "time_ms", name="clock_ms"
        )
        .select("*", *window.span(col("time_ms")))
        .groupBy("file_name")
        .agg(
            count("*").alias("event_cnt"),
            count_if(lag_ms > 0).alias("out_of_order_cnt"),
            floor_div(F.max(lag_ms), to_millis(SECOND)).alias("max_lag_s"),
            count_if(window.closed_in_span(col("clock_ms")) > 0).alias(
                "missed_window_cnt"
            ),
        )
    )


def compute_watermark_losses(
    feeds: Mapping[str, tuple[DataFrame, Hits]],
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the hits that would miss any window (late) or all windows (lost), per feed and watermark delay.

    The watermark for a row is the maximum ``ts`` of all rows in the feed that arrived strictly before it, including
    non-hits, minus the delay.
    """
    labelled_feeds = (
        filter_not_null(events, "ts").select(
            lit(name).alias("feed"),
            unix_micros("arrived_at").alias("arrived_us"),
            unix_millis("ts").alias("time_ms"),
            hits.condition().alias("is_hit"),
            *window.span(),
        )
        for name, (events, hits) in feeds.items()
    )
    arrivals = materialize(
        _preaggregate_arrivals(
            reduce(DataFrame.unionByName, labelled_feeds), delays, window
        )
    )
    all_feeds = arrivals.sparkSession.range(1).select(
        explode(lit(list(feeds))).alias("feed")
    )
    return (
        with_preceding_max(
            arrivals,
            ["feed"],
            "arrived_us",
            _arrival_chunk(),
            "time_ms",
            name="clock_ms",
        )
        .unionByName(all_feeds.withColumn("cnt", lit(0)), allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            array(*(_aggregate_losses(delay, window) for delay in delays)).alias(
                "losses"
            )
        )
        .select("feed", inline("losses"))
    )


def _arrival_chunk() -> Column:
    return floor_div(col("arrived_us"), _CHUNK_MICROSECONDS)


def _preaggregate_arrivals(
    arrivals: DataFrame, delays: Sequence[timedelta], window: SlidingWindow
) -> DataFrame:
    """Pre-aggregate hits into ``cnt`` where arrival order does not matter, leaving fewer rows to sort.

    In most arrival-time chunks, no window closes under any of the delays. All rows in such a chunk can be treated as
    arriving at the start of the chunk.
    """
    chunked_arrivals = arrivals.withColumn("chunk", _arrival_chunk())
    feed_window = Window.partitionBy("feed").orderBy("chunk")

    def get_first_open_windows(frame_end: int) -> Column:
        max_event_time_ms = F.max("time_ms").over(
            feed_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return array(
            *(
                window.first_ending_after(max_event_time_ms - to_millis(delay))
                for delay in delays
            )
        )

    chunk_flags = (
        chunked_arrivals.groupBy("feed", "chunk")
        .agg(F.max("time_ms").alias("time_ms"))
        .select(
            "feed",
            "chunk",
            (get_first_open_windows(-1) == get_first_open_windows(0)).alias("quiet"),
        )
    )
    arrival_us = when(col("quiet"), col("chunk") * _CHUNK_MICROSECONDS).otherwise(
        col("arrived_us")
    )
    return (
        join_lookup(chunked_arrivals, chunk_flags, ["feed", "chunk"])
        .groupBy("feed", arrival_us.alias("arrived_us"), FIRST_WINDOW, LAST_WINDOW)
        .agg(F.max("time_ms").alias("time_ms"), count_if("is_hit").alias("cnt"))
    )


def _aggregate_losses(delay: timedelta, window: SlidingWindow) -> Column:
    """Aggregate late-data metrics for one delay over rows with a window span, ``clock_ms`` and hit count ``cnt``."""
    hit_cnt = col("cnt")
    missed_windows = window.closed_in_span(col("clock_ms") - to_millis(delay))
    return struct(
        lit(delay // SECOND).alias("delay_s"),
        F.sum(hit_cnt).alias("event_cnt"),
        F.sum(when(missed_windows > 0, hit_cnt).otherwise(0)).alias("late_cnt"),
        F.sum(
            when(
                missed_windows > col(LAST_WINDOW) - col(FIRST_WINDOW), hit_cnt
            ).otherwise(0)
        ).alias("lost_cnt"),
        F.sum(hit_cnt * missed_windows).alias("missed_window_cnt"),
    )


def estimate_arrival_delays(
    feeds: Mapping[str, DataFrame], rank_error: float = 0.001
) -> DataFrame:
    """Estimate arrival delay percentiles per feed and arrival hour.

    The delay is ``arrived_at`` minus ``ts``. Each percentile has a relative rank error of at most ``rank_error``.
    """
    arrived_ms = unix_millis("arrived_at")
    feed_delays = (
        filter_not_null(events, "ts").select(
            lit(name).alias("feed"),
            period_start_ms(arrived_ms, HOUR).alias("hour_start_ms"),
            (arrived_ms - unix_millis("ts")).alias("delay_ms"),
        )
        for name, events in feeds.items()
    )
    percents = (50, 95, 99)
    percentiles = percentile_approx(
        "delay_ms", [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        reduce(DataFrame.unionByName, feed_delays)
        .groupBy("feed", "hour_start_ms")
        .agg(
            count("*").alias("event_cnt"),
            *(
                percentiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
            F.max("delay_ms").alias("max_ms"),
        )
    )
