"""Personalised top-N recommendations based on category affinity and sustained item popularity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    rint,
    sequence,
    sqrt,
    timestamp_millis,
    unix_millis,
    when,
)

from clickrank.functions.epoch import HOUR, to_epoch_ms, period_number
from clickrank.operators.hits import filter_not_null
from clickrank.operators.joins import join_lookup, join_materialized_lookup
from clickrank.operators.ordered import with_row_number, with_range_bucket
from clickrank.operators.partitions import estimate_partition_count
from clickrank.operators.ranking import DEFAULT_N, top_n
from clickrank.storage.workspace import materialize

# Candidate pools (the ``shelf`` column) are keyed by category id. These sentinel ids are outside its 32-bit range.
_GLOBAL_POOL_ID = 2**32
_UNCATEGORIZED_POOL_ID = 2**32 + 1

# Smoothing prior for user affinities: a pseudo-count of items viewed from the global pool.
_PRIOR_ITEMS = 10

_POSITIONS_PER_ROW = 10_000


def recommend(views: DataFrame, cutoff: datetime, n: int = DEFAULT_N) -> DataFrame:
    """Return each user's top ``n`` items by ``score``, among those that only other users viewed before ``cutoff``.

    Each item belongs to two candidate pools: its category's pool and the global pool. A user is modelled as choosing
    a category pool in proportion to the number of its items they have viewed, then an item in proportion to
    popularity; ``score`` is proportional to the resulting probability. Popularity is the squared sum of the square
    roots of hourly viewer counts, which favours sustained interest over short spikes.
    """
    history = _filter_before_cutoff(views, cutoff)
    seen = materialize(history.select("user_id", "item_id").distinct())
    items = materialize(
        history.groupBy("item_id", period_number(unix_millis("ts"), HOUR).alias("hour"))
        .agg(
            count_distinct("user_id").alias("viewer_cnt"),
            F.min("category_id").alias("category_id"),
        )
        .groupBy("item_id")
        .agg(
            rint(F.pow(F.sum(sqrt("viewer_cnt")), 2)).cast("bigint").alias("weight"),
            coalesce(_latest_category(), lit(_UNCATEGORIZED_POOL_ID)).alias("shelf"),
        )
    )
    total_weight = items.agg(F.sum("weight")).first()[0] or 1
    seen_counts = (
        join_materialized_lookup(seen, items.drop("weight"), ["item_id"])
        .groupBy("user_id", "shelf")
        .count()
    )
    pool_weights = items.groupBy("shelf").agg(F.sum("weight").alias("shelf_weight"))
    category_affinities = join_lookup(seen_counts, pool_weights, ["shelf"]).select(
        "user_id",
        "shelf",
        col("count").alias("seen_cnt"),
        (col("count") / col("shelf_weight") + _PRIOR_ITEMS / total_weight).alias(
            "pull"
        ),
    )
    affinities = category_affinities.unionByName(
        _build_global_affinities(seen, pull=_PRIOR_ITEMS / total_weight)
    )
    return _rank_unseen_items(
        affinities,
        items.unionByName(items.withColumn("shelf", lit(_GLOBAL_POOL_ID))),
        seen,
        n,
    )


def recommend_popular(
    views: DataFrame, cutoff: datetime, n: int = DEFAULT_N
) -> DataFrame:
    """Return the popularity baseline: each user's top ``n`` unseen items by distinct viewers before ``cutoff``."""
    seen = materialize(
        _filter_before_cutoff(views, cutoff).select("user_id", "item_id").distinct()
    )
    items = seen.groupBy("item_id").agg(
        count("*").alias("weight"), lit(_GLOBAL_POOL_ID).alias("shelf")
    )
    return _rank_unseen_items(
        _build_global_affinities(seen, pull=1.0), materialize(items), seen, n
    )


def recommendation_quality(
    recommendations: DataFrame, views: DataFrame, cutoff: datetime, n: int = DEFAULT_N
) -> DataFrame:
    """Count personalised and baseline hits: recommended items that the user viewed at or after ``cutoff``."""
    holdout = filter_not_null(views, "user_id").filter(
        col("ts") >= timestamp_millis(lit(to_epoch_ms(cutoff)))
    )
    baseline = recommend_popular(views, cutoff, n).withColumn("personal", lit(False))
    return (
        recommendations.withColumn("personal", lit(True))
        .unionByName(baseline)
        .join(holdout.select("user_id", "item_id").distinct(), ["user_id", "item_id"])
        .agg(
            count_if("personal").alias("hit_cnt"),
            count_if(~col("personal")).alias("popular_hit_cnt"),
        )
    )


def _filter_before_cutoff(views: DataFrame, cutoff: datetime) -> DataFrame:
    return filter_not_null(views, "user_id").filter(
        col("ts") < timestamp_millis(lit(to_epoch_ms(cutoff)))
    )


def _latest_category() -> Column:
    return max_by("category_id", when(isnotnull("category_id"), col("hour")))


def _build_global_affinities(seen: DataFrame, pull: float) -> DataFrame:
    return seen.groupBy("user_id").agg(
        lit(_GLOBAL_POOL_ID).alias("shelf"),
        count("*").alias("seen_cnt"),
        lit(pull).alias("pull"),
    )


def _rank_unseen_items(
    affinities: DataFrame, pool_items: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen items, scored by item ``weight`` times the best pool affinity (``pull``).

    If a user has seen ``seen_cnt`` items in a pool, its top ``n`` unseen items are within the first ``seen_cnt + n``
    positions. Limiting candidates to that depth is exact, and scales with views rather than with users times items.
    """
    bucketed = with_range_bucket(pool_items, "item_id", like=pool_items).withColumn(
        "deficit", -col("weight")
    )
    ranked = with_row_number(
        bucketed, per=["shelf"], chunk=["deficit", "bucket"], order=["item_id"]
    )
    positions = materialize(
        ranked.select("shelf", col("row_num").alias("position"), "item_id", "weight")
    )

    affinities = materialize(affinities)
    depth = col("seen_cnt") + n
    probe_cnt = affinities.agg(F.sum(depth)).first()[0] or 0
    num_partitions = estimate_partition_count(
        affinities.sparkSession, probe_cnt + seen.count()
    )
    end_position = least(col("start") + (_POSITIONS_PER_ROW - 1), depth)
    probes = (
        affinities.withColumn(
            "start", explode(sequence(lit(1), depth, lit(_POSITIONS_PER_ROW)))
        )
        .repartition(num_partitions, "user_id", "start")
        .withColumn("position", explode(sequence("start", end_position)))
    )
    score = (col("weight") * col("pull")).alias("score")
    candidates = join_materialized_lookup(
        probes, positions, ["shelf", "position"]
    ).select("user_id", "item_id", score)
    unseen = (
        candidates.unionByName(seen, allowMissingColumns=True)
        # Each user-item pair has at most three rows, so map-side aggregation would only waste memory.
        .repartition(num_partitions, "user_id", "item_id")
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("seen"))
        .filter(~col("seen"))
        .drop("seen")
    )
    return top_n(unseen, ["user_id"], "item_id", n, score="score")
