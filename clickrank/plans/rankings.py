"""Window counts and leaderboards over stored tables of typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.analyses import leaderboards, leaders
from clickrank.functions.epoch import DAY, HOUR, MINUTE, SECOND, to_millis
from clickrank.operators.hits import ITEM_VIEWS, filter_not_null
from clickrank.operators.parsing import parse_behavior_lines
from clickrank.operators.ranking import (
    DEFAULT_N,
    rank_all_keys,
    leaderboard,
    build_leaderboard_with_ties,
)
from clickrank.operators.sql import count_views_in_sql, rank_counts_in_sql
from clickrank.operators.windows import DEFAULT_WINDOW, SlidingWindow, window_counts
from clickrank.plans import sql_parts as sql
from clickrank.sources.generic_events import as_behavior_events, read_generic_events
from clickrank.sources.tables import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    read_requests,
    read_views,
)
from clickrank.sources.topics import RECORD_IDENTITY, record_lines, stored_topic

HORIZONS = {
    SlidingWindow(10 * MINUTE, 5 * MINUTE): 3,
    SlidingWindow(25 * MINUTE, 10 * MINUTE): 5,
    SlidingWindow(HOUR, HOUR): 5,
    SlidingWindow(DAY, HOUR): 20,
}


def item_window_counts(
    spark: SparkSession, data_folder: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count views per item and window. Defaults to a one-hour window sliding every five minutes."""
    return window_counts(read_views(spark, data_folder), ["item_id"], window)


ITEM_WINDOW_COUNTS_SQL = f"SELECT item_id, window_end_ms, cnt FROM {sql.ITEM_COUNTS}"


def page_window_counts(
    spark: SparkSession, data_folder: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count GET requests per URL and window. Defaults to a one-hour window sliding every five minutes."""
    return window_counts(read_requests(spark, data_folder), ["url"], window)


PAGE_WINDOW_COUNTS_SQL = f"SELECT url, window_end_ms, cnt FROM {sql.aggregate_by_window(sql.assign_windows(sql.REQUESTS), 'url')}"


def top_items(
    spark: SparkSession,
    data_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Return the most viewed items per window: by default the top five of the past hour, every five minutes."""
    return leaderboard(read_views(spark, data_folder), "item_id", window, n)


TOP_ITEMS_SQL = f"SELECT * FROM {sql.ITEM_LEADERBOARD}"


def top_items_in_sql(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the item leaderboard in Spark SQL over named views, for users who prefer to edit SQL."""
    return rank_counts_in_sql(
        count_views_in_sql(read_views(spark, data_folder), DEFAULT_WINDOW), DEFAULT_N
    )


TOP_ITEMS_IN_SQL_SQL = (
    f"SELECT item_id, cnt, window_end_ms, row_num FROM {sql.ITEM_LEADERBOARD}"
)


def top_pages(
    spark: SparkSession,
    data_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Return the most requested URLs per window: by default the top five of the past hour, every five minutes."""
    return leaderboard(read_requests(spark, data_folder), "url", window, n)


TOP_PAGES_SQL = f"SELECT * FROM {sql.build_leaderboard(sql.REQUESTS, 'url')}"


def item_window_ranks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank all viewed items in each window, so that any item's rank can be looked up."""
    return rank_all_keys(read_views(spark, data_folder), "item_id")


ITEM_WINDOW_RANKS_SQL = (
    f"SELECT * FROM {sql.build_leaderboard(sql.VIEWS, 'item_id', n=None)}"
)


def top_items_with_ties(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top five ranks per window. Tied items share a rank, so none is dropped by an item ID tiebreak."""
    return build_leaderboard_with_ties(read_views(spark, data_folder), "item_id")


TOP_ITEMS_WITH_TIES_SQL = f"""
SELECT *, rank() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC) AS place,
       count(*) OVER (PARTITION BY window_end_ms, cnt) AS tied_cnt
FROM {sql.ITEM_COUNTS} QUALIFY place <= 5
"""


def top_items_many_windows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build item leaderboards for four window sizes, from ten minutes to a day, in a single pass over the events."""
    rankings = leaderboards.build_multi_window_leaderboards(
        read_views(spark, data_folder), "item_id", HORIZONS
    )
    minute_cols = (
        (col(f"{name}_ms") / to_millis(MINUTE)).cast("int").alias(f"{name}_min")
        for name in ("size", "slide")
    )
    return rankings.select(*minute_cols, "*").drop("size_ms", "slide_ms")


TOP_ITEMS_MANY_WINDOWS_SQL = " UNION ALL ".join(
    f"SELECT {size} AS size_min, {slide} AS slide_min, * "
    f"FROM {sql.build_leaderboard(sql.VIEWS, 'item_id', size * 60_000, slide * 60_000, n)}"
    for size, slide, n in [(10, 5, 3), (25, 10, 5), (60, 60, 5), (1440, 60, 20)]
)


def top_pages_fine_slide(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top five URLs per ten-minute window, sliding every five seconds, for a near-real-time display."""
    return leaderboard(
        read_requests(spark, data_folder), "url", SlidingWindow(10 * MINUTE, 5 * SECOND)
    )


TOP_PAGES_FINE_SLIDE_SQL = f"SELECT * FROM {sql.build_leaderboard(sql.REQUESTS, 'url', size=600_000, slide=5_000)}"


def top_items_from_shared_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the item leaderboard from a generic event table, for sites without a behavior log."""
    return leaderboard(
        ITEM_VIEWS.of(as_behavior_events(read_generic_events(spark, data_folder))),
        "item_id",
    )


_SHARED_VIEWS = f"""(
    SELECT TRY_CAST(member AS BIGINT) AS item_id, {sql.to_epoch_ms("ts")} AS ts_ms, 'pv' AS behavior
    FROM (SELECT *, CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS member FROM events)
    WHERE event_type = 'view' AND regexp_full_match(member, '-?[0-9]+'))"""
TOP_ITEMS_FROM_SHARED_EVENTS_SQL = (
    f"SELECT * FROM {sql.build_leaderboard(sql.views_in(_SHARED_VIEWS), 'item_id')}"
)


def window_traffic_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each window's view, viewer and item counts and its top five's view share, to put ranks in context."""
    return leaderboards.summarize_traffic(read_views(spark, data_folder))


WINDOW_TRAFFIC_SUMMARY_SQL = f"""
SELECT window_end_ms, view_cnt, viewer_cnt, item_cnt, top_cnt / view_cnt AS top_share
FROM (SELECT window_end_ms, count(*) AS view_cnt, count(DISTINCT user_id) AS viewer_cnt,
             count(DISTINCT item_id) AS item_cnt
      FROM {sql.assign_windows(sql.VIEWS)} GROUP BY window_end_ms)
JOIN (SELECT window_end_ms, sum(cnt) AS top_cnt FROM {sql.ITEM_LEADERBOARD} GROUP BY window_end_ms) USING (window_end_ms)
"""


def top_items_per_category(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build an item leaderboard per category. Each view is attributed to the ``category_id`` on its own row."""
    return leaderboard(
        filter_not_null(read_views(spark, data_folder), "category_id"),
        "item_id",
        within=["category_id"],
    )


_CATEGORY_VIEWS = f"(SELECT * FROM {sql.VIEWS} WHERE category_id IS NOT NULL)"
TOP_ITEMS_PER_CATEGORY_SQL = f"SELECT * FROM {sql.build_grouped_leaderboard(_CATEGORY_VIEWS, 'category_id', 'item_id')}"


def top_categories(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five most viewed categories per window, each with its top item to show whether one item dominates."""
    return leaderboards.build_category_leaderboard(read_views(spark, data_folder))


TOP_CATEGORIES_SQL = f"""
SELECT categories.*, items.item_id AS lead_item_id, items.cnt AS lead_item_cnt
FROM {sql.build_leaderboard(_CATEGORY_VIEWS, "category_id")} categories
JOIN {sql.build_grouped_leaderboard(_CATEGORY_VIEWS, "category_id", "item_id", n=1)} items USING (window_end_ms, category_id)
"""


def top_items_per_behavior(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build an item leaderboard per behavior type, such as view, add-to-cart or purchase."""
    events = filter_not_null(
        BEHAVIOR_EVENTS.read(spark, data_folder), "behavior", "item_id", "ts"
    )
    return leaderboard(events, "item_id", within=["behavior"])


_ACTIONS = (
    f"(SELECT * FROM {sql.BEHAVIOR} WHERE behavior IS NOT NULL AND item_id IS NOT NULL)"
)
TOP_ITEMS_PER_BEHAVIOR_SQL = (
    f"SELECT * FROM {sql.build_grouped_leaderboard(_ACTIONS, 'behavior', 'item_id')}"
)


def top_items_by_viewers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top five items per window by distinct viewers, a metric that reloads cannot inflate."""
    return leaderboards.rank_items_by_viewers(read_views(spark, data_folder))


_VIEWER_COUNTS = sql.aggregate_by_window(
    sql.assign_windows(sql.VIEWS), "item_id", "count(DISTINCT user_id) AS viewer_cnt"
)
TOP_ITEMS_BY_VIEWERS_SQL = f"""
SELECT * FROM {sql.rank_rows(_VIEWER_COUNTS, "viewer_cnt DESC, item_id")} WHERE viewer_cnt > 0
"""


def top_items_without_heavy_users(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the item leaderboard, excluding user-hours with over 40 views to filter out crawlers and reloads."""
    return leaderboard(
        leaderboards.drop_heavy_user_hours(read_views(spark, data_folder)), "item_id"
    )


_MODERATE_VIEWS = f"""(
    SELECT * FROM {sql.VIEWS}
    QUALIFY user_id IS NULL OR count(*) OVER (PARTITION BY user_id, {sql.floor_to("ts_ms", sql.ONE_HOUR_MS)}) <= 40)"""
TOP_ITEMS_WITHOUT_HEAVY_USERS_SQL = (
    f"SELECT * FROM {sql.build_leaderboard(_MODERATE_VIEWS, 'item_id')}"
)


def top_paths_per_section(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a leaderboard per site section, keyed by URL path so that query strings do not split a page's count."""
    return leaderboards.rank_paths_by_section(read_requests(spark, data_folder))


_PATHS = f"""(
    SELECT ts_ms, regexp_extract(url, '^[^?#]*') AS url_path, regexp_extract(url, '^/([^/?#]*)', 1) AS site_section
    FROM {sql.REQUESTS})"""
TOP_PATHS_PER_SECTION_SQL = (
    f"SELECT * FROM {sql.build_grouped_leaderboard(_PATHS, 'site_section', 'url_path')}"
)


def top_client_addresses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five busiest IPs per window, with distinct URL counts to tell crawling from repeated requests."""
    return leaders.rank_ips_by_requests(ACCESS_EVENTS.read(spark, data_folder))


_ADDRESS_COUNTS = sql.aggregate_by_window(
    sql.assign_windows(f"(SELECT * FROM {sql.ACCESS} WHERE ip IS NOT NULL)"),
    "ip",
    "count(*) AS cnt, count(DISTINCT url) AS url_cnt",
)
TOP_CLIENT_ADDRESSES_SQL = (
    f"SELECT * FROM {sql.rank_rows(_ADDRESS_COUNTS, 'cnt DESC, ip')}"
)


def top_items_all_feeds(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build one item leaderboard across the log files, the topic and the typed table, with per-feed counts."""
    file_events = parse_behavior_lines(BEHAVIOR_LINES.read(spark, data_folder)).events
    topic_events = parse_behavior_lines(
        record_lines(stored_topic(data_folder).read(spark))
    ).events
    feeds = {
        "file": ITEM_VIEWS.of(file_events),
        "topic": ITEM_VIEWS.of(topic_events)
        .select(*RECORD_IDENTITY, "item_id", "ts")
        .distinct(),
        "table": read_views(spark, data_folder),
    }
    return leaderboards.build_multi_feed_leaderboard(feeds, "item_id")


_FEEDS = {
    "file": sql.VALID_BEHAVIOR_LINES,
    "topic": sql.VALID_TOPIC_LINES,
    "table": sql.BEHAVIOR,
}
_FEED_VIEWS = " UNION ALL ".join(
    f"SELECT item_id, ts_ms, '{name}' AS feed FROM {sql.views_in(events)}"
    for name, events in _FEEDS.items()
)
_FEED_COUNTS = sql.aggregate_by_window(
    sql.assign_windows(f"({_FEED_VIEWS})"),
    "item_id",
    ", ".join(
        [
            "count(*) AS cnt",
            *(f"count(*) FILTER (feed = '{name}') AS {name}_cnt" for name in _FEEDS),
        ]
    ),
)
TOP_ITEMS_ALL_FEEDS_SQL = f"""
SELECT window_end_ms, item_id, cnt, row_num, file_cnt, topic_cnt, table_cnt
FROM {sql.rank_rows(_FEED_COUNTS, "cnt DESC, item_id")}
"""
