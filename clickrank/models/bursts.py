"""Classify view bursts as manipulated or organic (such as a sale), using moderator bans as labels.

Bans arrive hours late and are sometimes wrong, but a burst whose views come mostly from banned accounts is almost
certainly paid traffic. Historical bursts are labelled this way, and the model scores new ones from view data alone.

A fraud ring appears as a group of viewers moving between the same bursts. Only each account's consecutive bursts are
linked, which avoids pairwise comparison of accounts or bursts.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    log,
    try_divide,
    unix_millis,
    when,
)

from clickrank.analyses.trends import detect_traffic_spikes
from clickrank.functions.epoch import HOUR, to_epoch_ms, to_millis, period_start_ms
from clickrank.models.logistic import fit_probability
from clickrank.operators.hits import filter_not_null
from clickrank.operators.joins import join_lookup
from clickrank.operators.ordered import pair_consecutive_values
from clickrank.storage.workspace import materialize

SIGNALS = ["reloading", "moving_together"]

_BURST_KEY = ["slot_start_ms", "item_id"]
# A burst is a clock hour in which an item's views reach this multiple of its trailing hourly mean.
_BURST_FACTOR = 4
_BASELINE_HOURS = 24
# Minimum number of accounts making the same burst-to-burst transition for it to count as coordinated.
_MIN_GROUP_ACCOUNTS = 3
# Smoothing pseudo-count of ordinary viewers added to each burst, so that very small audiences carry little weight.
_PRIOR_VIEWERS = 3


def score_bursts(
    views: DataFrame,
    bans: DataFrame,
    cutoff: datetime,
    min_views: int = 6,
    ban_delay: timedelta = 12 * HOUR,
) -> DataFrame:
    """Return each burst at or after ``cutoff`` with its ``SIGNALS``, ``score`` and eventual ``banned`` outcome.

    Training uses only bans before ``cutoff`` and bursts that ended at least ``ban_delay`` before it. If the training
    set has a single class, every score is the smoothed base rate. Views and bans with a null ``user_id`` are ignored.

    ``reloading`` is the log of views per viewer. ``moving_together`` is the share of viewers who moved as a group to
    or from another item's burst, so a fraud ring is detectable from its second burst onward.
    """
    cutoff_ms = to_epoch_ms(cutoff)
    burst_viewers = materialize(
        _find_burst_viewers(filter_not_null(views, "user_id"), min_views)
    )
    bursts = materialize(
        _label_bursts(burst_viewers, bans, cutoff_ms)
        .join(_count_coordinated_viewers(burst_viewers), _BURST_KEY, "left")
        .withColumn(
            "moving_together",
            coalesce("together_cnt", lit(0)) / (col("viewer_cnt") + _PRIOR_VIEWERS),
        )
    )

    train_df = bursts.filter(
        col("slot_start_ms") + to_millis(HOUR + ban_delay) <= cutoff_ms
    )
    scored = _fit_and_score(bursts.filter(col("slot_start_ms") >= cutoff_ms), train_df)
    return scored.select(*_BURST_KEY, "cnt", "viewer_cnt", *SIGNALS, "score", "banned")


def review_quality(bursts: DataFrame) -> DataFrame:
    """Compute precision and recall against eventual bans, flagging bursts that score above 0.5."""
    flagged = col("score") > 0.5
    banned = col("banned")
    return bursts.agg(
        count("*").alias("burst_cnt"),
        count_if(banned).alias("banned_cnt"),
        try_divide(count_if(flagged & banned), count_if(flagged)).alias("precision"),
        try_divide(count_if(flagged & banned), count_if(banned)).alias("recall"),
    )


def _find_burst_viewers(views: DataFrame, min_views: int) -> DataFrame:
    """Return the view count (``cnt``) per burst and account."""
    bursts = detect_traffic_spikes(
        views, "item_id", HOUR, _BASELINE_HOURS, _BURST_FACTOR, min_views
    ).select(*_BURST_KEY)
    bucketed = views.select(
        "user_id",
        "item_id",
        period_start_ms(unix_millis("ts"), HOUR).alias("slot_start_ms"),
    )
    return (
        join_lookup(bucketed, bursts, _BURST_KEY, "left_semi")
        .groupBy(*_BURST_KEY, "user_id")
        .agg(count("*").alias("cnt"))
    )


def _label_bursts(
    burst_viewers: DataFrame, bans: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Aggregate to one row per burst.

    ``banned`` is true if most views came from banned accounts. ``label`` is the same, using only bans before the cutoff.
    """

    def is_majority_of_views(condition: Column) -> Column:
        return 2 * F.sum(when(condition, col("cnt")).otherwise(0)) > F.sum("cnt")

    first_bans = (
        filter_not_null(bans, "user_id")
        .groupBy("user_id")
        .agg(unix_millis(F.min("banned_at")).alias("ban_ms"))
    )
    return (
        join_lookup(burst_viewers, first_bans, ["user_id"], "left")
        .groupBy(*_BURST_KEY)
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("viewer_cnt"),
            log(avg("cnt")).alias("reloading"),
            is_majority_of_views(isnotnull("ban_ms")).alias("banned"),
            is_majority_of_views(col("ban_ms") < cutoff_ms)
            .cast("double")
            .alias("label"),
        )
    )


def _count_coordinated_viewers(burst_viewers: DataFrame) -> DataFrame:
    """Count each burst's viewers who moved as a group to or from another item's burst, as ``together_cnt``."""
    transition_key = ["earlier", "later"]
    burst_pairs = pair_consecutive_values(
        burst_viewers, ["user_id"], _BURST_KEY, chunk=col("slot_start_ms")
    )
    transitions = materialize(
        burst_pairs.filter(col("earlier.item_id") != col("later.item_id"))
    )
    frequent_transitions = (
        transitions.groupBy(*transition_key)
        .count()
        .filter(col("count") >= _MIN_GROUP_ACCOUNTS)
    )
    return (
        join_lookup(transitions, frequent_transitions, transition_key, "left_semi")
        .select("user_id", inline(array(*transition_key)))
        .groupBy(*_BURST_KEY)
        .agg(count_distinct("user_id").alias("together_cnt"))
    )


def _fit_and_score(bursts: DataFrame, train_df: DataFrame) -> DataFrame:
    train_cnt, banned_cnt = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if banned_cnt in (0, train_cnt):
        return bursts.withColumn("score", lit((banned_cnt + 1) / (train_cnt + 2)))
    return bursts.withColumn("score", fit_probability(train_df, SIGNALS, "label"))
