"""Spark SQL implementations of item counting and ranking over temporary views."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame

from clickrank.functions.epoch import format_interval, to_millis
from clickrank.operators.partitions import estimate_partition_count
from clickrank.operators.windows import SlidingWindow

# The predicate references ts to prevent pushdown below a stream's watermark, so all behavior types advance event time.
COUNT_VIEWS_SQL = """
SELECT item_id, count(item_id) AS cnt, unix_millis(window.end) AS window_end_ms
FROM {events}
WHERE CASE WHEN behavior = 'pv' AND item_id IS NOT NULL THEN ts END IS NOT NULL
GROUP BY item_id, window(ts, '{size}', '{slide}')
"""

# Batch equivalent that avoids duplicating each page view per window. A span's views are added to the item's count at
# its first window and subtracted after its last, so a running sum yields runs of windows with a constant count.
COUNT_STORED_VIEWS_SQL = """
WITH views AS (
    SELECT item_id, unix_millis(ts) AS ts_ms
    FROM {events}
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
spans AS (
    SELECT /*+ REPARTITION({partitions:d}, item_id) */
        item_id,
        ts_ms - pmod(ts_ms - {size_ms:d}L, {slide_ms:d}L) + {slide_ms:d}L AS first_end_ms,
        ts_ms - pmod(ts_ms, {slide_ms:d}L) + {size_ms:d}L AS last_end_ms,
        count(*) AS cnt
    FROM views
    GROUP BY ALL
),
steps AS (
    SELECT item_id, stack(2, first_end_ms, cnt, last_end_ms + {slide_ms:d}L, -cnt) AS (first_end_ms, gain)
    FROM spans
),
runs AS (
    SELECT
        item_id,
        first_end_ms,
        lead(first_end_ms) OVER (PARTITION BY item_id ORDER BY first_end_ms) - {slide_ms:d}L AS last_end_ms,
        sum(gain) OVER (PARTITION BY item_id ORDER BY first_end_ms ROWS UNBOUNDED PRECEDING) AS cnt
    FROM steps
)
SELECT item_id, cnt, explode(sequence(first_end_ms, last_end_ms, {slide_ms:d}L)) AS window_end_ms
FROM runs
WHERE first_end_ms <= last_end_ms AND cnt > 0
"""

# Computes the same counts by grouping on item and period, with one counter for each window that starts in the period.
COUNT_VIEWS_BY_PERIOD_SQL = """
SELECT item_id, cnt, unix_millis(period.start) + position * {slide_ms:d}L + {size_ms:d}L AS window_end_ms
FROM (
    SELECT item_id, period, array({counters}) AS counts
    FROM (
        SELECT item_id, period, unix_millis(ts) - unix_millis(period.start) AS offset_ms
        FROM (
            SELECT item_id, ts, window(ts, '{reach}', '{period}') AS period
            FROM {events}
            WHERE CASE WHEN behavior = 'pv' AND item_id IS NOT NULL THEN ts END IS NOT NULL
        )
    )
    GROUP BY item_id, period
)
LATERAL VIEW posexplode(counts) AS position, cnt
WHERE cnt > 0
"""
_WINDOW_COUNT_SQL = "count_if(offset_ms BETWEEN {first_ms:d} AND {last_ms:d})"
MAX_WINDOWS_PER_PERIOD = 64

RANK_COUNTS_SQL = """
SELECT item_id, cnt, window_end_ms, CAST(row_num AS BIGINT) AS row_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
    FROM {counts}
)
WHERE row_num <= {n:d}
"""

# Prefilters to each window's top n counts, including ties, to avoid sorting the rest. This scans a stored table twice:
# a histogram first gives the minimum qualifying count, in one row per window regardless of item cardinality.
TOP_N_CANDIDATES_SQL = """(
    SELECT /*+ BROADCAST(cuts) */ item_id, cnt, window_end_ms
    FROM {counts}
    JOIN (
        SELECT window_end_ms, min(cnt) AS lowest_cnt
        FROM (
            SELECT *, sum(item_cnt) OVER (PARTITION BY window_end_ms ORDER BY cnt DESC) - item_cnt AS better_cnt
            FROM (SELECT window_end_ms, cnt, count(*) AS item_cnt FROM {counts} GROUP BY window_end_ms, cnt)
        )
        WHERE better_cnt < {n:d}
        GROUP BY window_end_ms
    ) AS cuts USING (window_end_ms)
    WHERE cnt >= lowest_cnt
)"""


@contextmanager
def named_view(frame: DataFrame, label: str) -> Iterator[str]:
    """Register ``frame`` as a uniquely named temporary view for the duration of a ``with`` block and yield its name."""
    view_name = f"{label}_{uuid.uuid4().hex}"
    frame.createTempView(view_name)
    try:
        yield view_name
    finally:
        frame.sparkSession.catalog.dropTempView(view_name)


def count_views_in_sql(events: DataFrame, window: SlidingWindow) -> DataFrame:
    """Count page views in batch or streaming behavior events, returning ``item_id``, ``cnt`` and ``window_end_ms``."""
    spark = events.sparkSession
    size = window.size
    slide = window.slide
    with named_view(
        events.select("item_id", "behavior", "ts"), "behavior_events"
    ) as view_name:
        if events.isStreaming:
            return spark.sql(
                COUNT_VIEWS_SQL.format(
                    events=view_name,
                    size=format_interval(size),
                    slide=format_interval(slide),
                )
            )
        num_partitions = estimate_partition_count(
            spark, events.count() * window.overlap
        )
        return spark.sql(
            COUNT_STORED_VIEWS_SQL.format(
                events=view_name,
                partitions=num_partitions,
                size_ms=to_millis(size),
                slide_ms=to_millis(slide),
            )
        )


def count_views_by_period_in_sql(
    events: DataFrame, window: SlidingWindow, period: timedelta
) -> DataFrame:
    """Like ``count_views_in_sql``, but streaming windows in the same ``period`` share a state row and close together."""
    if window.slides_in(period) > MAX_WINDOWS_PER_PERIOD:
        raise ValueError(
            f"at most {MAX_WINDOWS_PER_PERIOD} windows can be released together here"
        )
    size_ms = to_millis(window.size)
    slide_ms = to_millis(window.slide)
    start_offsets_ms = range(0, to_millis(period), slide_ms)
    with named_view(
        events.select("item_id", "behavior", "ts"), "behavior_events"
    ) as view_name:
        statement = COUNT_VIEWS_BY_PERIOD_SQL.format(
            events=view_name,
            counters=", ".join(
                _WINDOW_COUNT_SQL.format(first_ms=start, last_ms=start + size_ms - 1)
                for start in start_offsets_ms
            ),
            reach=format_interval(window.reach(period)),
            period=format_interval(period),
            size_ms=size_ms,
            slide_ms=slide_ms,
        )
        return events.sparkSession.sql(statement)


def rank_counts_in_sql(counts: DataFrame, n: int, stored: bool = False) -> DataFrame:
    """Return each window's top ``n`` item counts with ``row_num``. Set ``stored`` if ``counts`` is cheap to scan twice."""
    with named_view(counts, "item_counts") as view_name:
        candidates_sql = (
            TOP_N_CANDIDATES_SQL.format(counts=view_name, n=n) if stored else view_name
        )
        return counts.sparkSession.sql(
            RANK_COUNTS_SQL.format(counts=candidates_sql, n=n)
        )
