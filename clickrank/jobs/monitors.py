"""Streaming jobs that monitor the traffic feeding the leaderboards, reading typed events from Parquet files."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.epoch import HOUR, MINUTE
from clickrank.jobs.leaderboards import ACCESS_DELAY, BEHAVIOR_DELAY
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.streaming.attribution import PurchaseMatcher
from clickrank.streaming.job import CATCH_UP, StreamJob, StreamOptions
from clickrank.streaming.requests import flood_alerts, frequent_pages, visitor_sessions


def alert_on_floods(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    threshold: int = 20,
    delay: timedelta = ACCESS_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Append an alert whenever an IP address requests the same URL ``threshold`` times within a calendar minute."""
    job = StreamJob(spark, output_folder, options)
    return _monitor_requests(
        job, input_folder, "alerts", partial(flood_alerts, threshold=threshold), delay
    )


def track_sessions(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    gap: timedelta = 30 * MINUTE,
    delay: timedelta = ACCESS_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Sessionize requests by IP address, and append each session as it closes, with its entry and exit pages."""
    job = StreamJob(spark, output_folder, options)
    job.require_unchanged(gap=gap)
    return _monitor_requests(
        job, input_folder, "sessions", partial(visitor_sessions, gap=gap), delay
    )


def list_frequent_pages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    min_share: float = 0.01,
    delay: timedelta = ACCESS_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Append the URLs with at least ``min_share`` of each hour's requests, keeping one small sketch per hour."""
    job = StreamJob(spark, output_folder, options)
    job.require_unchanged(min_share=min_share)
    return _monitor_requests(
        job,
        input_folder,
        "frequent_pages",
        partial(frequent_pages, min_share=min_share),
        delay,
    )


def match_purchases(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    lookback: timedelta = HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Append each purchase, matched with the buyer's views of that item in the preceding ``lookback`` window."""
    job = StreamJob(spark, output_folder, options)
    matcher = PurchaseMatcher(lookback, settle_every=job.release_every() or lookback)
    job.require_unchanged(lookback=lookback, settle_every=matcher.settle_every)
    events = job.watermarked(
        BEHAVIOR_EVENTS.stream(spark, input_folder, options.batch_limit), delay
    )
    job.append_finished(
        "purchases", matcher.settled(events), matcher.matches, rereads=True
    )
    return job.run().table("purchases")


def _monitor_requests(
    job: StreamJob,
    input_folder: str,
    table_name: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    delay: timedelta,
) -> DataFrame:
    requests = ACCESS_EVENTS.stream(job.spark, input_folder, job.options.batch_limit)
    job.append(table_name, aggregate_fn(job.watermarked(requests, delay)))
    return job.run().table(table_name)
