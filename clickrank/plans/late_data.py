"""Queries that measure the impact of late events and the strategies for handling them.

The streaming queries replay a stored table in arrival order, with one delivery (input batch) and job run per UTC date.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from clickrank.analyses import lateness
from clickrank.jobs import corrections, late_events, live
from clickrank.operators.hits import ITEM_VIEWS, PAGE_REQUESTS
from clickrank.operators.windows import WINDOW_END
from clickrank.plans import sql_parts as sql
from clickrank.sources.replay import Result, by_arrival_date, replay
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.storage.workspace import new_scratch_path
from clickrank.streaming.job import RUN_TO_END


def _replay_by_arrival_date(events: DataFrame, job: Callable[..., Result]) -> Result:
    spark = events.sparkSession
    output_path = new_scratch_path(spark, job.__name__)
    return replay(
        events,
        by_arrival_date(),
        lambda input_path, is_last: job(
            spark, input_path, output_path, options=RUN_TO_END.ending_if(is_last)
        ),
    )


def stream_item_counts_drop_late(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count item views with no allowed lateness. A late view counts only in the windows that are still open."""
    return _replay_by_arrival_date(
        BEHAVIOR_EVENTS.read(spark, data_folder), late_events.count_items_keeping_late
    ).counts


STREAM_ITEM_COUNTS_DROP_LATE_SQL = f"""
SELECT item_id, window_end_ms, count(*) AS cnt
FROM {sql.assign_windows(sql.views_in(sql.with_max_event_time_by_delivery(sql.BEHAVIOR)))}
WHERE clock_ms IS NULL OR window_end_ms > clock_ms GROUP BY ALL
"""


def stream_late_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the requests dropped from at least one page count window despite a one-minute watermark delay."""
    late_requests = _replay_by_arrival_date(
        ACCESS_EVENTS.read(spark, data_folder), late_events.count_pages_keeping_late
    ).late
    return late_requests.select(
        "ip",
        "url",
        unix_millis("ts").alias("ts_ms"),
        "watermark_ms",
        "missed_window_cnt",
    )


STREAM_LATE_REQUESTS_SQL = f"""
SELECT ip, url, ts_ms, clock_ms - 60000 AS watermark_ms,
       least((watermark_ms - {sql.floor_to("ts_ms", sql.FIVE_MINUTES_MS)}) // {sql.FIVE_MINUTES_MS}, 12) AS missed_window_cnt
FROM {sql.requests_in(sql.with_max_event_time_by_delivery(sql.ACCESS))} WHERE clock_ms IS NOT NULL AND missed_window_cnt > 0
"""


def stream_live_leaderboard_changelog(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Return the item leaderboard changelog: the rows retracted and inserted by each delivery."""
    changes = _replay_by_arrival_date(
        BEHAVIOR_EVENTS.read(spark, data_folder), live.keep_item_leaderboard
    ).changes
    return changes.select(
        "delivery_date", "is_insert", WINDOW_END, "item_id", "cnt", "row_num"
    )


def _ranking_changes_sql(hits: str, key: str) -> str:
    cumulative_hits = f"(SELECT * FROM {hits} JOIN dates ON {sql.date_of('arrived_ms')} <= delivery_date)"
    return f"""(
    WITH dates AS (SELECT delivery_date, lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
                   FROM (SELECT DISTINCT {sql.date_of("arrived_ms")} AS delivery_date FROM {hits})),
    after_delivery AS {sql.build_grouped_leaderboard(cumulative_hits, "delivery_date", key)},
    before_delivery AS (SELECT window_end_ms, next_date AS delivery_date, {key}, cnt, row_num
                        FROM after_delivery JOIN dates USING (delivery_date) WHERE next_date IS NOT NULL)
    SELECT true AS is_insert, * FROM (FROM after_delivery EXCEPT FROM before_delivery)
    UNION ALL
    SELECT false, * FROM (FROM before_delivery EXCEPT FROM after_delivery))"""


STREAM_LIVE_LEADERBOARD_CHANGELOG_SQL = f"""
SELECT delivery_date, is_insert, window_end_ms, item_id, cnt, row_num FROM {_ranking_changes_sql(sql.VIEWS, "item_id")}
"""


def stream_page_leaderboard_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the top pages into a serving table, recording the delivery that last updated each row."""
    return _replay_by_arrival_date(
        ACCESS_EVENTS.read(spark, data_folder), live.keep_page_leaderboard
    ).ranking


STREAM_PAGE_LEADERBOARD_UPSERT_SQL = f"""
SELECT board.*, max(delivery_date) AS changed_on
FROM {sql.build_leaderboard(sql.REQUESTS, "url")} board
JOIN {_ranking_changes_sql(sql.REQUESTS, "url")} USING (window_end_ms, row_num)
GROUP BY ALL
"""


def leaderboard_late_corrections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish item leaderboards from on-time views, correct them for late data, and return the changed rows."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    output_path = new_scratch_path(spark, "published-boards")
    corrections.publish_boards(events, output_path)
    return corrections.repair_boards(events, output_path)


_IN_TIME = (
    f"(SELECT * FROM {sql.assign_windows(sql.VIEWS)} WHERE arrived_ms < window_end_ms)"
)
LEADERBOARD_LATE_CORRECTIONS_SQL = f"""
SELECT window_end_ms, row_num, published.item_id AS published_item_id, published.cnt AS published_cnt,
       corrected.item_id, corrected.cnt
FROM {sql.ITEM_LEADERBOARD} corrected
LEFT JOIN {sql.rank_rows(sql.aggregate_by_window(_IN_TIME, "item_id"), "cnt DESC, item_id")} published USING (window_end_ms, row_num)
WHERE published.item_id IS DISTINCT FROM corrected.item_id OR published.cnt IS DISTINCT FROM corrected.cnt
"""


def watermark_delay_losses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure how much data each of five watermark delays would drop from the item and page counts."""
    return lateness.compute_watermark_losses(
        {
            "behavior": (BEHAVIOR_EVENTS.read(spark, data_folder), ITEM_VIEWS),
            "access": (ACCESS_EVENTS.read(spark, data_folder), PAGE_REQUESTS),
        }
    )


def _late_event_stats_sql(
    feed: str, events: str, filter_hits: Callable[[str], str]
) -> str:
    events_with_max_time = sql.with_max_event_time(events, "epoch_us(arrived_at)")
    window_ends = f"[{sql.floor_to('ts_ms', sql.FIVE_MINUTES_MS)} + step * {sql.FIVE_MINUTES_MS} FOR step IN range(1, 13)]"
    return f"""
    SELECT '{feed}' AS feed, delay_s, count(ts_ms) AS event_cnt, count(*) FILTER (missed > 0) AS late_cnt,
           count(*) FILTER (missed = 12) AS lost_cnt, CAST(coalesce(sum(missed), 0) AS BIGINT) AS missed_window_cnt
    FROM (SELECT delay_s, ts_ms, len([1 FOR end_ms IN {window_ends} IF end_ms <= clock_ms - delay_s * 1000]) AS missed
          FROM (SELECT unnest([0, 10, 60, 300, 3600]) AS delay_s) LEFT JOIN {filter_hits(events_with_max_time)} ON true)
    GROUP BY delay_s"""


WATERMARK_DELAY_LOSSES_SQL = f"""
{_late_event_stats_sql("behavior", sql.BEHAVIOR, sql.views_in)}
UNION ALL {_late_event_stats_sql("access", sql.ACCESS, sql.requests_in)}
"""
