"""User journey queries: conversion, co-viewed items, page navigation, linked accounts and retention."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.analyses import leaders, navigation, shoppers
from clickrank.plans import sql_parts as sql
from clickrank.sources.tables import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    read_requests,
    read_views,
)


def top_items_purchase_followup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each top-five item's cart additions, purchases and buyers in the following hour, to measure conversion."""
    return leaders.count_sales_after_ranking(BEHAVIOR_EVENTS.read(spark, data_folder))


TOP_ITEMS_PURCHASE_FOLLOWUP_SQL = f"""
SELECT board.*, count(*) FILTER (behavior = 'cart') AS cart_cnt, count(*) FILTER (behavior = 'buy') AS buy_cnt,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyer_cnt
FROM {sql.ITEM_LEADERBOARD} board LEFT JOIN {sql.assign_windows(sql.BEHAVIOR)} later
    ON later.item_id = board.item_id AND later.window_end_ms = board.window_end_ms + {sql.ONE_HOUR_MS}
GROUP BY ALL
"""


def top_items_page_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count requests for each top-five item's page in the same window, to reconcile the behavior and access feeds."""
    return leaders.count_top_item_page_requests(
        read_views(spark, data_folder), read_requests(spark, data_folder)
    )


TOP_ITEMS_PAGE_REQUESTS_SQL = f"""
SELECT board.*, count(url) AS request_cnt, count(DISTINCT ip) AS address_cnt
FROM {sql.ITEM_LEADERBOARD} board LEFT JOIN {sql.assign_windows(sql.REQUESTS)} requests
    ON requests.window_end_ms = board.window_end_ms AND regexp_extract(url, '^[^?#]*') = '/item/' || item_id
GROUP BY ALL
"""


def view_to_purchase_funnel(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count users per item at each funnel stage: view, then add to cart or favourite, then purchase."""
    return shoppers.build_purchase_funnel(BEHAVIOR_EVENTS.read(spark, data_folder))


VIEW_TO_PURCHASE_FUNNEL_SQL = """
WITH viewed AS (
    SELECT *, min(ts) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id) AS viewed_at
    FROM behavior_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
interested AS (
    SELECT *, min(ts) FILTER (behavior IN ('cart', 'fav') AND ts >= viewed_at)
              OVER (PARTITION BY user_id, item_id) AS interested_at
    FROM viewed WHERE viewed_at IS NOT NULL)
SELECT item_id, count(DISTINCT user_id) AS viewer_cnt,
       count(DISTINCT user_id) FILTER (interested_at IS NOT NULL) AS interested_cnt,
       count(DISTINCT user_id) FILTER (behavior = 'buy' AND ts >= interested_at) AS buyer_cnt
FROM interested GROUP BY item_id
"""


def items_viewed_together(spark: SparkSession, data_folder: str) -> DataFrame:
    """Recommend each item's top five co-viewed items, ranked by how many users viewed both in the same hour."""
    return shoppers.find_coviewed_items(read_views(spark, data_folder))


_ITEM_PARTNERS = f"""(
    WITH baskets AS (
        SELECT * FROM (SELECT DISTINCT user_id, {sql.floor_to("ts_ms", sql.ONE_HOUR_MS)} AS hour_ms, item_id
                       FROM {sql.VIEWS})
        QUALIFY count(*) OVER (PARTITION BY user_id, hour_ms) <= 50)
    SELECT one.item_id, other.item_id AS other_item_id, count(DISTINCT user_id) AS user_cnt
    FROM baskets one JOIN baskets other USING (user_id, hour_ms)
    WHERE one.item_id <> other.item_id GROUP BY ALL HAVING user_cnt >= 2)"""
ITEMS_VIEWED_TOGETHER_SQL = f"SELECT * FROM {sql.rank_rows(_ITEM_PARTNERS, 'user_cnt DESC, other_item_id', 'item_id')}"


def top_next_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five most frequently requested next pages for each page."""
    return navigation.rank_next_pages(read_requests(spark, data_folder))


_PAGE_MOVES = f"""(
    SELECT url, next_url, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY url) AS move_share
    FROM (SELECT url, lead(url) OVER visit AS next_url, lead(epoch_us(ts)) OVER visit - epoch_us(ts) AS pause_us
          FROM {sql.REQUESTS} WHERE ip IS NOT NULL WINDOW visit AS (PARTITION BY ip ORDER BY ts, url))
    WHERE url <> next_url AND pause_us <= 1800e6 GROUP BY url, next_url)"""
TOP_NEXT_PAGES_SQL = (
    f"SELECT * FROM {sql.rank_rows(_PAGE_MOVES, 'cnt DESC, next_url', 'url')}"
)


def page_importance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute PageRank over the page transition graph, to within 0.1%. Reloads do not increase a page's score."""
    return navigation.compute_page_ranks(read_requests(spark, data_folder))


def linked_account_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group accounts into connected components by shared IP address, to estimate the number of distinct visitors."""
    return navigation.group_accounts_by_shared_ip(
        ACCESS_EVENTS.read(spark, data_folder)
    )


LINKED_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT user_id, ip FROM access_events WHERE user_id NOT IN ('', '-')),
shared AS (SELECT * FROM used QUALIFY count(*) OVER (PARTITION BY ip) <= 20),
links AS (SELECT DISTINCT one.user_id, other.user_id AS other_id FROM shared one JOIN shared other USING (ip)),
reached(user_id, origin_id) AS (
    SELECT DISTINCT user_id, user_id FROM used
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (user_id) WHERE origin_id < other_id)
SELECT *, count(*) OVER (PARTITION BY lead_user_id) AS account_cnt
FROM (SELECT user_id, min(origin_id) AS lead_user_id FROM reached GROUP BY user_id)
"""


def user_retention_cohorts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    return shoppers.build_retention_cohorts(BEHAVIOR_EVENTS.read(spark, data_folder))


USER_RETENTION_COHORTS_SQL = f"""
WITH days AS (
    SELECT DISTINCT user_id, {sql.date_of("ts_ms")} AS active_on FROM {sql.BEHAVIOR}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL),
users AS (SELECT user_id, min(active_on) AS cohort_date FROM days GROUP BY user_id),
cohorts AS (SELECT cohort_date, count(*) AS cohort_cnt FROM users GROUP BY cohort_date)
SELECT cohort_date, CAST(active_on - cohort_date AS INTEGER) AS day_no, cohort_cnt, count(*) AS active_cnt,
       count(*) / cohort_cnt AS retained_share
FROM days JOIN users USING (user_id) JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day_no, cohort_cnt
"""
