"""User behavior analyses: purchase funnels, retention cohorts and co-viewed items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    stack,
    unix_millis,
    when,
)

from clickrank.functions.epoch import HOUR, period_number, utc_date
from clickrank.operators.hits import BUY, CART, FAVOURITE, VIEW, filter_not_null
from clickrank.operators.joins import join_materialized_lookup
from clickrank.operators.partitions import estimate_partition_count
from clickrank.operators.ranking import DEFAULT_N, top_n
from clickrank.storage.workspace import materialize

_USER_ITEM_KEY = ["user_id", "item_id"]


def build_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count users per item at each funnel stage: view, then cart or favourite, then purchase.

    A user completes the funnel if a cart or favourite event falls between their first view and last purchase. Events
    with equal timestamps count as in order. Using aggregations and a join avoids sorting each user's history.
    """
    events = filter_not_null(events, *_USER_ITEM_KEY, "ts").filter(
        col("behavior").isin(VIEW, CART, FAVOURITE, BUY)
    )

    def get_event_time(*behaviors: str) -> Column:
        return when(col("behavior").isin(*behaviors), col("ts"))

    viewers = materialize(
        events.groupBy(*_USER_ITEM_KEY)
        .agg(
            F.min(get_event_time(VIEW)).alias("first_view"),
            (
                F.max(get_event_time(CART, FAVOURITE)) >= F.min(get_event_time(VIEW))
            ).alias("interested"),
            F.max(get_event_time(BUY)).alias("last_buy"),
        )
        .filter(isnotnull("first_view"))
    )
    candidate_buyers = viewers.filter(
        col("interested") & (col("last_buy") >= col("first_view"))
    )
    buyer_counts = (
        join_materialized_lookup(
            events.filter(col("behavior").isin(CART, FAVOURITE)),
            candidate_buyers,
            _USER_ITEM_KEY,
        )
        .filter(col("ts").between(col("first_view"), col("last_buy")))
        .groupBy("item_id")
        .agg(count_distinct("user_id").alias("buyer_cnt"))
    )
    return (
        viewers.groupBy("item_id")
        .agg(
            count("*").alias("viewer_cnt"),
            count_if("interested").alias("interested_cnt"),
        )
        .join(buyer_counts, "item_id", "left")
        .fillna(0, ["buyer_cnt"])
    )


def build_retention_cohorts(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active UTC date and count those active ``day_no`` days later.

    Events are deduplicated by user and date before the shuffle, so even the most active user adds one row per day.
    """
    user_dates = filter_not_null(events, "user_id", "ts").select(
        "user_id", utc_date(unix_millis("ts")).alias("date")
    )
    return (
        user_dates.distinct()
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_no"))
        .agg(count("*").alias("active_cnt"))
        .withColumn(
            "cohort_cnt", F.max("active_cnt").over(Window.partitionBy("cohort_date"))
        )
        .select("cohort_date", "day_no", "cohort_cnt", "active_cnt")
        .withColumn("retained_share", col("active_cnt") / col("cohort_cnt"))
    )


def find_coviewed_items(
    views: DataFrame, n: int = DEFAULT_N, max_basket: int = 50, min_users: int = 2
) -> DataFrame:
    """Return each item's top ``n`` co-viewed items, ranked by distinct users who viewed both in the same clock hour.

    A basket is the set of items that a user viewed in one hour. Baskets with more than ``max_basket`` items are
    dropped entirely as crawler traffic, which also bounds the number of pairs per view.

    The partition count scales with the number of pairs. Baskets are partitioned by user, so each user's pairs are
    deduplicated locally before any pair is shuffled.
    """
    basket_window = Window.partitionBy("user_id", "hour").orderBy("item_id")
    baskets = materialize(
        filter_not_null(views, "user_id")
        .select(
            "user_id", period_number(unix_millis("ts"), HOUR).alias("hour"), "item_id"
        )
        .distinct()
        # max_basket + 1 items are enough to detect a crawler, so avoid shuffling or collecting the rest.
        .withColumn("position", row_number().over(basket_window))
        .filter(col("position") <= max_basket + 1)
        .groupBy("user_id", "hour")
        .agg(sort_array(collect_list("item_id")).alias("items"))
        .filter(size("items").between(2, max_basket))
    )
    total_pairs = (
        baskets.agg(
            F.sum(size("items") * (size("items") - 1) / 2).cast("bigint")
        ).first()[0]
        or 0
    )
    pair_counts = (
        baskets.repartition(
            estimate_partition_count(views.sparkSession, total_pairs), "user_id"
        )
        .select("user_id", "items", posexplode("items").alias("position", "smaller"))
        .select(
            "user_id",
            "smaller",
            explode(F.slice("items", col("position") + 2, max_basket)).alias("greater"),
        )
        .distinct()
        .groupBy("smaller", "greater")
        .agg(count("*").alias("user_cnt"))
        .filter(col("user_cnt") >= min_users)
    )
    symmetric_pairs = stack(lit(2), "smaller", "greater", "greater", "smaller").alias(
        "item_id", "other_item_id"
    )
    return top_n(
        pair_counts.select(symmetric_pairs, "user_cnt"),
        ["item_id"],
        "other_item_id",
        n,
        score="user_cnt",
    )
