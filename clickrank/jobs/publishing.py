"""Publish log files to a topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from clickrank.jobs.landing import LANDED, landed_places
from clickrank.jobs.leaderboards import append_ranking, read_topic_events
from clickrank.operators.hits import ITEM_VIEWS
from clickrank.operators.ranking import DEFAULT_N
from clickrank.operators.windows import DEFAULT_WINDOW, SlidingWindow
from clickrank.sources.logs import stream_lines
from clickrank.sources.topics import Topic
from clickrank.storage.versions import Version
from clickrank.streaming.job import (
    BACKFILL,
    CATCH_UP,
    UNLIMITED_DELAY,
    StreamJob,
    StreamOptions,
)


class CountMismatchError(RuntimeError):
    """Raised when record counts show that lines were lost or duplicated while publishing or consuming."""


def publish_log_files(
    spark: SparkSession,
    input_folder: str,
    topic: Topic,
    output_folder: str,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Publish each raw line of the files arriving in a folder as a record without a key.

    Later runs skip files already published. Returns the ``receipts`` table, with the ``line_cnt`` of each batch so far.
    """
    job = StreamJob(spark, output_folder, options)
    producer_id = job.identity()

    def publish_batch(lines: DataFrame, version: Version) -> None:
        read_count = lines.count()
        published_count = topic.publish(lines, producer_id, version.number)
        if published_count != read_count:
            raise CountMismatchError(
                f"read {read_count} lines but published {published_count} records"
            )
        spark.range(1, numPartitions=1).select(
            lit(read_count).cast("bigint").alias("line_cnt")
        ).write.parquet(version.path)

    job.commit_batches(
        "receipts",
        stream_lines(spark, input_folder, options.batch_limit),
        publish_batch,
    )
    return job.run().store("receipts").appended("line_cnt BIGINT")


def publish_and_rank_items(
    spark: SparkSession,
    input_folder: str,
    topic: Topic,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    batch_limit: int | None = None,
) -> DataFrame:
    """Publish complete behavior logs to a dedicated topic, rank its items, and reconcile the record counts.

    Parallel publishing does not preserve line order, so the consumer keeps all windows open until the end of the topic.
    """
    batch_counts = publish_log_files(
        spark,
        input_folder,
        topic,
        f"{output_folder}/loader",
        StreamOptions(batch_limit=batch_limit),
    )

    consumer = StreamJob(
        spark, f"{output_folder}/consumer", replace(BACKFILL, batch_limit=batch_limit)
    )
    append_ranking(
        consumer,
        read_topic_events(consumer, topic.from_start(), UNLIMITED_DELAY),
        ITEM_VIEWS,
        window,
        n,
    ).run()

    read_count = batch_counts.agg(F.sum("line_cnt")).first()[0] or 0
    landed = landed_places(consumer.store(LANDED))
    parsed_count, quarantined_count = landed.agg(
        count_if("is_event"), count_if(~col("is_event"))
    ).first()
    if read_count != parsed_count + quarantined_count:
        raise CountMismatchError(
            f"read {read_count} lines but parsed {parsed_count} records and quarantined {quarantined_count}"
        )
    return consumer.table("ranking")
