"""Streaming jobs over typed events, replayed from stored tables in event-time order.

Each replay splits the table into batches by event-time range and restarts the job after delivering each batch.
"""

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis

from clickrank.functions.epoch import SECOND, to_epoch_ms
from clickrank.jobs import leaderboards, monitors
from clickrank.operators.hits import filter_not_null
from clickrank.operators.ranking import DEFAULT_N
from clickrank.operators.sql import TOP_N_CANDIDATES_SQL, RANK_COUNTS_SQL
from clickrank.operators.windows import DEFAULT_WINDOW, WINDOW_END
from clickrank.plans import sql_parts as sql
from clickrank.sources.replay import by_event_time, held_back, replay
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.storage.workspace import materialize, new_scratch_path, temporary_folder
from clickrank.streaming.job import (
    BACKFILL,
    CATCH_UP,
    RUN_TO_END,
    StreamJob,
    StreamOptions,
)

# State holds every window in the current micro-batch, so jobs with a state row per window use more, smaller batches.
_SHORT_STRETCHES = 4


def _replay_in_time_order(
    events: DataFrame,
    job: Callable[..., DataFrame],
    options: StreamOptions,
    stretches: int = 2,
) -> DataFrame:
    spark = events.sparkSession
    output_path = new_scratch_path(spark, job.__name__)
    return replay(
        events,
        by_event_time(events, stretches),
        lambda input_path, is_last: job(
            spark, input_path, output_path, options=options.ending_if(is_last)
        ),
    )


def top_items_restart(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the streaming item leaderboard, stopping with windows still open and restarting from the checkpoint."""
    return _replay_in_time_order(
        BEHAVIOR_EVENTS.read(spark, data_folder),
        leaderboards.rank_item_events,
        RUN_TO_END,
    )


TOP_ITEMS_RESTART_SQL = f"SELECT * FROM {sql.ITEM_LEADERBOARD}"


def stream_top_items_clock_guarded(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the streaming item leaderboard, quarantining events timestamped more than ten seconds after their arrival."""
    options = replace(BACKFILL, max_clock_lead=10 * SECOND)
    return _replay_in_time_order(
        BEHAVIOR_EVENTS.read(spark, data_folder), leaderboards.rank_item_events, options
    )


STREAM_TOP_ITEMS_CLOCK_GUARDED_SQL = f"""
SELECT * FROM {sql.build_leaderboard(f"(SELECT * FROM {sql.VIEWS} WHERE ts_ms - arrived_ms <= 10000)", "item_id")}
"""


def stream_closed_item_counts(
    spark: SparkSession, data_folder: str, stretches: int = _SHORT_STRETCHES
) -> DataFrame:
    """Return the item counts emitted by an unbounded stream, which cover only windows closed by the watermark."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    return _replay_in_time_order(
        events, leaderboards.count_item_events, CATCH_UP, stretches
    )


STREAM_CLOSED_ITEM_COUNTS_SQL = f"""
SELECT item_id, window_end_ms, cnt FROM {sql.ITEM_COUNTS} WHERE window_end_ms <= (SELECT max(ts_ms) FROM {sql.BEHAVIOR})
"""


def stream_closed_top_pages(
    spark: SparkSession, data_folder: str, stretches: int = _SHORT_STRETCHES
) -> DataFrame:
    """Return the page leaderboards emitted by an unbounded stream with a one-minute watermark delay."""
    requests = ACCESS_EVENTS.read(spark, data_folder)
    return _replay_in_time_order(
        requests, leaderboards.rank_page_events, CATCH_UP, stretches
    )


STREAM_CLOSED_TOP_PAGES_SQL = f"""
SELECT * FROM {sql.build_leaderboard(sql.REQUESTS, "url")} WHERE window_end_ms <= (SELECT max(ts_ms) - 60000 FROM {sql.ACCESS})
"""


_READING_CUTS_MS = [
    to_epoch_ms(datetime(2024, 2, 29, 12, tzinfo=UTC)),
    to_epoch_ms(datetime(2024, 3, 1, 12, tzinfo=UTC)),
]


def serve_running_sql_leaderboard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Snapshot the item leaderboard with SQL after each of three batches, while the streaming count query keeps running."""
    events = filter_not_null(BEHAVIOR_EVENTS.read(spark, data_folder), "ts")
    batch_col = sum(
        (
            (unix_millis("ts") >= cutoff_ms).cast("int")
            for cutoff_ms in _READING_CUTS_MS
        ),
        lit(1),
    )
    view_name = f"item_counts_{uuid.uuid4().hex}"
    snapshots = []
    candidates_sql = TOP_N_CANDIDATES_SQL.format(counts=view_name, n=DEFAULT_N)
    with temporary_folder(spark, "served-counts") as output_path, held_back(
        events, batch_col
    ) as (input_path, _, deliver_batch):
        job = StreamJob(spark, output_path, StreamOptions(trigger_interval=SECOND / 10))
        event_stream = job.watermarked(
            BEHAVIOR_EVENTS.stream(spark, input_path), leaderboards.BEHAVIOR_DELAY
        )
        with leaderboards.serve_counts(
            job, event_stream, DEFAULT_WINDOW, DEFAULT_N, view_name
        ).running() as [count_query]:
            for batch_number in range(1, len(_READING_CUTS_MS) + 2):
                deliver_batch(batch_number)
                count_query.processAllAvailable()
                ranking = spark.sql(
                    RANK_COUNTS_SQL.format(counts=candidates_sql, n=DEFAULT_N)
                )
                snapshots.append(
                    materialize(ranking.withColumn("reading_no", lit(batch_number)))
                )
    spark.catalog.dropTempView(view_name)
    return reduce(DataFrame.union, snapshots).select(
        "reading_no", "item_id", WINDOW_END, "cnt", "row_num"
    )


SERVE_RUNNING_SQL_LEADERBOARD_SQL = f"""
WITH readings (reading_no, cut_ms) AS (VALUES (1, {_READING_CUTS_MS[0]}), (2, {_READING_CUTS_MS[1]}), (3, NULL)),
clocks AS (
    SELECT reading_no, max(ts_ms) AS clock_ms FROM readings JOIN {sql.BEHAVIOR} ON cut_ms IS NULL OR ts_ms < cut_ms
    GROUP BY reading_no)
SELECT reading_no, item_id, window_end_ms, cnt, row_num FROM clocks JOIN {sql.ITEM_LEADERBOARD} ON window_end_ms <= clock_ms
"""


def stream_request_flood_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Alert on each minute in which an IP address requested one URL at least 20 times, enough to distort the ranking."""
    return _replay_in_time_order(
        ACCESS_EVENTS.read(spark, data_folder), monitors.alert_on_floods, RUN_TO_END
    )


STREAM_REQUEST_FLOOD_ALERTS_SQL = f"""
SELECT ip, url, {sql.floor_to("ts_ms", 60_000)} AS minute_start_ms, count(*) AS cnt,
       count(*) FILTER (http_method = 'GET') AS get_cnt
FROM {sql.ACCESS} WHERE ip IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING cnt >= 20
"""


def stream_visitor_sessions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sessionize requests by IP address, splitting on gaps over 30 minutes, and report entry and exit pages."""
    return _replay_in_time_order(
        ACCESS_EVENTS.read(spark, data_folder), monitors.track_sessions, RUN_TO_END
    )


STREAM_VISITOR_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY ip ORDER BY ts) > 1800e6 AS resumes
    FROM {sql.REQUESTS} WHERE ip IS NOT NULL)
SELECT ip, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS request_cnt,
       first(url ORDER BY ts, url) AS entry_url, last(url ORDER BY ts, url) AS exit_url
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM marked)
GROUP BY ip, visit
"""


def stream_purchases_after_view(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match each purchase to the buyer's views of that item in the preceding hour."""
    return _replay_in_time_order(
        BEHAVIOR_EVENTS.read(spark, data_folder), monitors.match_purchases, BACKFILL
    )


STREAM_PURCHASES_AFTER_VIEW_SQL = f"""
WITH moments AS (
    SELECT DISTINCT user_id, item_id, behavior, ts_ms FROM {sql.BEHAVIOR}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)
SELECT buy.user_id, buy.item_id, buy.ts_ms AS buy_ms, count(seen.ts_ms) AS view_cnt, max(seen.ts_ms) AS last_view_ms
FROM (SELECT * FROM moments WHERE behavior = 'buy') buy LEFT JOIN (SELECT * FROM moments WHERE behavior = 'pv') seen
    ON seen.user_id = buy.user_id AND seen.item_id = buy.item_id
    AND seen.ts_ms BETWEEN buy.ts_ms - {sql.ONE_HOUR_MS} AND buy.ts_ms
GROUP BY ALL
"""


def stream_approx_frequent_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find heavy-hitter URLs with at least 1% of each hour's requests, without storing a count per URL."""
    return _replay_in_time_order(
        ACCESS_EVENTS.read(spark, data_folder), monitors.list_frequent_pages, RUN_TO_END
    )
