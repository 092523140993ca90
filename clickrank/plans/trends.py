"""Queries that track changes in rankings and traffic over time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from clickrank.analyses import trends
from clickrank.functions.epoch import DAY, to_epoch_ms
from clickrank.jobs import history
from clickrank.operators.ranking import leaderboard
from clickrank.plans import sql_parts as sql
from clickrank.sources.tables import BEHAVIOR_EVENTS, read_requests, read_views
from clickrank.storage.workspace import new_scratch_path

_FIRST_ROLL_UP = datetime(2024, 3, 2, tzinfo=UTC)


def decayed_item_popularity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score items hourly, decaying views exponentially with a one-hour half-life so that scores decline smoothly."""
    return trends.compute_decayed_popularity(read_views(spark, data_folder), "item_id")


DECAYED_ITEM_POPULARITY_SQL = f"""
SELECT hours.item_id, hour_end_ms, cnt, sum(pow(0.5, (hour_end_ms * 1000 - epoch_us(ts)) / 3600e6)) AS score
FROM (SELECT item_id, {sql.floor_to("ts_ms", sql.ONE_HOUR_MS)} + {sql.ONE_HOUR_MS} AS hour_end_ms, count(*) AS cnt
      FROM {sql.VIEWS} GROUP BY ALL) hours
JOIN {sql.VIEWS} earlier ON earlier.item_id = hours.item_id AND earlier.ts_ms < hour_end_ms
GROUP BY ALL
"""


def leaderboard_movements(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the items that entered, left or changed rank in the top five between consecutive windows."""
    return trends.compute_rank_changes(
        leaderboard(read_views(spark, data_folder), "item_id"), "item_id"
    )


LEADERBOARD_MOVEMENTS_SQL = f"""
WITH board AS {sql.ITEM_LEADERBOARD}
SELECT window_end_ms, item_id, prev_row_num, row_num,
       CASE WHEN prev_row_num IS NULL THEN 'entered' WHEN row_num IS NULL THEN 'left'
            WHEN row_num < prev_row_num THEN 'up' ELSE 'down' END AS movement
FROM board
FULL JOIN (SELECT window_end_ms + {sql.FIVE_MINUTES_MS} AS window_end_ms, item_id, row_num AS prev_row_num FROM board)
    USING (window_end_ms, item_id)
WHERE row_num IS DISTINCT FROM prev_row_num
"""


def leaderboard_streaks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each item's streaks of consecutive top-five windows, to distinguish sustained from brief popularity."""
    return trends.compute_rank_streaks(
        leaderboard(read_views(spark, data_folder), "item_id"), "item_id"
    )


LEADERBOARD_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, lag(window_end_ms) OVER (PARTITION BY item_id ORDER BY window_end_ms)
              IS DISTINCT FROM window_end_ms - {sql.FIVE_MINUTES_MS} AS enters
    FROM {sql.ITEM_LEADERBOARD})
SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms, count(*) AS window_cnt,
       min(row_num) AS best_row_num, max(cnt) AS peak_cnt
FROM (SELECT *, count_if(enters) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS stay FROM marked)
GROUP BY item_id, stay
"""


def rising_items(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top five items per window by hour-over-hour view gain, to surface trends masked by popular items."""
    return trends.rank_by_gain(read_views(spark, data_folder), "item_id")


_GAINS = f"""(
    SELECT later.*, coalesce(earlier.cnt, 0) AS prev_cnt, later.cnt - prev_cnt AS gain
    FROM {sql.ITEM_COUNTS} later LEFT JOIN {sql.ITEM_COUNTS} earlier
        ON earlier.item_id = later.item_id AND earlier.window_end_ms = later.window_end_ms - {sql.ONE_HOUR_MS}
    WHERE gain > 0)"""
RISING_ITEMS_SQL = f"SELECT * FROM {sql.rank_rows(_GAINS, 'gain DESC, item_id')}"


def item_peak_windows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each item's peak one-hour sliding window and the number of windows in which it was viewed."""
    return trends.find_peak_windows(
        read_views(spark, data_folder), "item_id"
    ).withColumnRenamed("event_cnt", "view_cnt")


ITEM_PEAK_WINDOWS_SQL = f"""
SELECT item_id, CAST(sum(cnt) // 12 AS BIGINT) AS view_cnt, max(cnt) AS peak_cnt,
       first(window_end_ms ORDER BY cnt DESC, window_end_ms) AS peak_end_ms, count(*) AS window_cnt
FROM {sql.ITEM_COUNTS} GROUP BY item_id
"""


def page_traffic_spikes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find five-minute buckets where a URL reached 5x its prior-hour request rate, suggesting a surge or an attack."""
    return trends.detect_traffic_spikes(read_requests(spark, data_folder), "url")


PAGE_TRAFFIC_SPIKES_SQL = f"""
SELECT slots.*, coalesce(hours.cnt, 0) AS prior_cnt
FROM (SELECT url, {sql.floor_to("ts_ms", sql.FIVE_MINUTES_MS)} AS slot_start_ms, count(*) AS cnt
      FROM {sql.REQUESTS} GROUP BY ALL) slots
LEFT JOIN {sql.aggregate_by_window(sql.assign_windows(sql.REQUESTS), "url")} hours
    ON hours.url = slots.url AND hours.window_end_ms = slot_start_ms
WHERE slots.cnt >= 5 AND 12 * slots.cnt >= 5 * prior_cnt
"""


def roll_up_count_history(
    spark: SparkSession, data_folder: str, first_run: datetime = _FIRST_ROLL_UP
) -> DataFrame:
    """Return item counts after two nightly rollups: five-minute grain for the last day, then hourly, then daily."""
    events = BEHAVIOR_EVENTS.read(spark, data_folder)
    output_path = new_scratch_path(spark, "count-history")
    before_first_run = col("arrived_at") < timestamp_millis(lit(to_epoch_ms(first_run)))
    history.roll_up_counts(events.filter(before_first_run), output_path, first_run)
    return history.roll_up_counts(
        events.filter(~before_first_run), output_path, first_run + DAY
    )


ROLL_UP_COUNT_HISTORY_SQL = f"""
SELECT item_id, CAST(floor(ts_ms / (period_min * 60000)) AS BIGINT) * period_min * 60000 AS period_start_ms, period_min,
       count(*) AS cnt
FROM (SELECT *, CASE WHEN ts_ms >= {to_epoch_ms(_FIRST_ROLL_UP)} THEN 5
                     WHEN ts_ms >= {to_epoch_ms(_FIRST_ROLL_UP - DAY)} THEN 60 ELSE 1440 END AS period_min
      FROM {sql.VIEWS})
GROUP BY ALL
"""
