"""Ingestion of raw logs and topics into typed tables partitioned by ``event_date``, the UTC date of ``ts``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickrank.jobs.landing import LANDED, by_date, land_stream, landed_events
from clickrank.operators.parsing import (
    LineParser,
    parse_access_lines,
    parse_behavior_lines,
)
from clickrank.sources.logs import stream_lines
from clickrank.sources.topics import Topic
from clickrank.streaming.job import CATCH_UP, StreamJob, StreamOptions
from clickrank.streaming.tuning import unsorted_writes


def ingest_behavior_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest behavior log files added since the last run into the ``events`` table."""
    return _ingest_files(
        spark, input_folder, output_folder, parse_behavior_lines, options
    )


def ingest_access_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    zone: str = "UTC",
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest access log files added since the last run into the ``events`` table, parsing timestamps in ``zone``."""
    return _ingest_files(
        spark,
        input_folder,
        output_folder,
        partial(parse_access_lines, zone=zone),
        options,
    )


def ingest_topic(
    spark: SparkSession,
    topic: Topic,
    output_folder: str,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest each behavior log record from a topic exactly once, into either the ``events`` or ``quarantine`` table."""
    job = StreamJob(spark, output_folder, options)
    land_stream(job, topic.stream(spark, options.batch_limit), topic.redelivers)
    return landed_events(job.run().store(LANDED))


def _ingest_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    parser: LineParser,
    options: StreamOptions,
) -> DataFrame:
    job = StreamJob(spark, output_folder, options)
    events = job.parse(stream_lines(spark, input_folder, options.batch_limit), parser)
    job.append("events", by_date(events), partition_by=["event_date"])
    with unsorted_writes(spark):
        return job.run().table("events")
