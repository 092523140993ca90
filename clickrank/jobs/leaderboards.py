"""Streaming jobs that emit counts or rankings once per sliding window, when the window closes.

Each job stores its tables and checkpoints in ``output_folder``, resumes from there on restart, and returns all output
written so far. ``delay`` is the watermark delay: how far out of order events can arrive without missing a window.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.epoch import MINUTE
from clickrank.jobs.landing import follow_events
from clickrank.operators.hits import ITEM_VIEWS, PAGE_REQUESTS, Hits
from clickrank.operators.parsing import parse_access_lines, parse_behavior_lines
from clickrank.operators.ranking import DEFAULT_N
from clickrank.operators.reports import leaderboard_reports
from clickrank.operators.sql import rank_counts_in_sql
from clickrank.operators.windows import DEFAULT_WINDOW, WINDOW_END, SlidingWindow
from clickrank.sources.logs import stream_lines
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.sources.topics import Topic
from clickrank.storage.versions import VERSION_COL, Version
from clickrank.storage.workspace import materialize
from clickrank.streaming.job import CATCH_UP, StreamJob, StreamOptions
from clickrank.streaming.tuning import adaptive_shuffles
from clickrank.streaming.windows import WindowCounter

# Behavior events are sent in event-time order; web servers log a request up to a minute after it starts.
BEHAVIOR_DELAY = timedelta(0)
ACCESS_DELAY = MINUTE

# Deduplication key columns. Together with the item ID and timestamp, they cover every field of a view event.
_VIEW_IDENTITY = ["user_id", "category_id"]


def report_top_items(
    spark: SparkSession,
    topic: Topic,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = BEHAVIOR_DELAY,
    zone: str = "UTC",
    console: bool = False,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Append a text report of a topic's most viewed items for each window, and print it if ``console`` is set."""
    job = StreamJob(spark, output_folder, options)
    events = read_topic_events(job, topic, delay)
    counter = _create_window_counter(job, ITEM_VIEWS, window, identity=())
    job.append_finished(
        "reports",
        counter.closed(events),
        lambda batch: leaderboard_reports(counter.ranking(batch, n), zone=zone),
        announce=_print_reports if console else None,
    )
    return job.run().table("reports")


def rank_topic_items(
    spark: SparkSession,
    topic: Topic,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = BEHAVIOR_DELAY,
    drop_retries: bool = False,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Rank the most viewed items from a topic. If ``drop_retries`` is set, deduplicate records on all fields."""
    job = StreamJob(spark, output_folder, options)
    events = read_topic_events(job, topic, delay)
    dedup_keys = _VIEW_IDENTITY if drop_retries else ()
    return (
        append_ranking(job, events, ITEM_VIEWS, window, n, dedup_keys)
        .run()
        .table("ranking")
    )


def rank_logged_items(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = BEHAVIOR_DELAY,
    view: str = "item_counts",
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Stream behavior log files into a table of finalized item counts, and rank each window in SQL as it closes.

    The counts are registered as a temporary view named ``view``, which can also be queried while the job is running.
    """
    job = StreamJob(spark, output_folder, options)
    events = job.parse(
        stream_lines(spark, input_folder, options.batch_limit), parse_behavior_lines
    )
    ranking_store = (
        serve_counts(job, job.watermarked(events, delay), window, n, view)
        .run()
        .store("ranking")
    )
    return ranking_store.appended(
        f"item_id BIGINT, {WINDOW_END} BIGINT, cnt BIGINT, row_num BIGINT"
    ).drop(VERSION_COL)


def rank_logged_pages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = ACCESS_DELAY,
    zone: str = "UTC",
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Rank the most requested URLs from access log files, parsing timestamps in ``zone``."""
    job = StreamJob(spark, output_folder, options)
    requests = job.parse(
        stream_lines(spark, input_folder, options.batch_limit),
        partial(parse_access_lines, zone=zone),
    )
    requests = job.watermarked(requests, delay)
    return (
        append_ranking(job, requests, PAGE_REQUESTS, window, n).run().table("ranking")
    )


def count_item_events(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    delay: timedelta = BEHAVIOR_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Count views per item and window from Parquet files of behavior events."""
    job = StreamJob(spark, output_folder, options)
    events = job.watermarked(
        BEHAVIOR_EVENTS.stream(spark, input_folder, options.batch_limit), delay
    )
    return append_counts(job, events, ITEM_VIEWS, window).run().table("counts")


def rank_item_events(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = BEHAVIOR_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Rank the most viewed items from Parquet files of behavior events."""
    job = StreamJob(spark, output_folder, options)
    events = job.watermarked(
        BEHAVIOR_EVENTS.stream(spark, input_folder, options.batch_limit), delay
    )
    return append_ranking(job, events, ITEM_VIEWS, window, n).run().table("ranking")


def rank_page_events(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = ACCESS_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Rank the most requested URLs from Parquet files of web requests."""
    job = StreamJob(spark, output_folder, options)
    requests = job.watermarked(
        ACCESS_EVENTS.stream(spark, input_folder, options.batch_limit), delay
    )
    return (
        append_ranking(job, requests, PAGE_REQUESTS, window, n).run().table("ranking")
    )


def read_topic_events(job: StreamJob, topic: Topic, delay: timedelta) -> DataFrame:
    """Return a topic's watermarked behavior events, which ``job`` first ingests with redeliveries deduplicated."""
    records = topic.stream(job.spark, job.options.batch_limit)
    return job.watermarked(follow_events(job, records, topic.redelivers), delay)


def serve_counts(
    job: StreamJob, events: DataFrame, window: SlidingWindow, n: int, view: str
) -> StreamJob:
    """Configure ``job`` to append each closed window's item ``counts`` and their ``ranking``, computed in SQL.

    All committed counts can be queried through a temporary view named ``view``, both during and after the run.
    """
    counter = _create_window_counter(job, ITEM_VIEWS, window, identity=())
    closed_windows = counter.closed(events)
    counts_store = job.store("counts")
    ranking_store = job.store("ranking")

    def write_batch(batch: DataFrame, version: Version) -> None:
        with adaptive_shuffles(job.spark, batch):
            final_counts = materialize(counter.counts(batch), version.path)
            if not ranking_store.has(version.number):
                with ranking_store.commit(version.number) as ranking_version:
                    rank_counts_in_sql(final_counts, n, stored=True).write.parquet(
                        ranking_version.path
                    )

    @cache
    def register_view() -> None:
        # A view defined in SQL lists its files again on every query, but cannot be created until some files exist.
        job.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM parquet.`{counts_store.pattern()}`"
        )

    counts_store.appended(counter.counts(closed_windows).schema).drop(
        VERSION_COL
    ).createOrReplaceTempView(view)
    job.commit_batches(
        "counts",
        closed_windows,
        write_batch,
        on_commit=lambda batch_id: register_view(),
    )
    return job


def append_counts(
    job: StreamJob, events: DataFrame, hits: Hits, window: SlidingWindow
) -> StreamJob:
    """Configure ``job`` to append a watermarked stream's closed-window counts to the ``counts`` table."""
    counter = _create_window_counter(job, hits, window, identity=())
    job.append_finished("counts", counter.closed(events), counter.counts)
    return job


def append_ranking(
    job: StreamJob,
    events: DataFrame,
    hits: Hits,
    window: SlidingWindow,
    n: int,
    identity: Sequence[str] = (),
) -> StreamJob:
    """Configure ``job`` to append a watermarked stream's closed-window leaderboards to the ``ranking`` table."""
    counter = _create_window_counter(job, hits, window, identity)
    job.append_finished(
        "ranking", counter.closed(events), partial(counter.ranking, n=n)
    )
    return job


def _create_window_counter(
    job: StreamJob, hits: Hits, window: SlidingWindow, identity: Sequence[str]
) -> WindowCounter:
    counter = WindowCounter(hits, window, job.release_every(), identity)
    job.require_unchanged(
        keys=[hits.key, *identity],
        size=window.size,
        slide=window.slide,
        period=counter.period,
    )
    if counter.is_bundled:
        job.declare_state_additive()
    return counter


def _print_reports(reports: DataFrame) -> None:
    for row in reports.orderBy(WINDOW_END).toLocalIterator():
        print(row.report, flush=True)
