"""Detect leaderboard entries with artificially inflated view counts.

There is no labelled training data, so detection is unsupervised. Since most entries are legitimate, the model estimates
a baseline audience from the leaderboard itself and scores each entry by how far it exceeds that baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from clickrank.operators.hits import filter_not_null
from clickrank.operators.joins import join_lookup
from clickrank.operators.ranking import DEFAULT_N, leaderboard
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_distinct_spans,
    merge_spans,
    explode_spans,
)
from clickrank.storage.workspace import materialize

SIGNALS = [
    "reloading",
    "single_purpose_accounts",
    "lockstep_accounts",
    "anonymous_views",
]

# An account is single-purpose if it viewed at most this many distinct items.
_SINGLE_PURPOSE_ITEMS = 3
# Lockstep thresholds: the minimum number of accounts that viewed an identical set of leaderboard items, and the
# minimum size of that set.
_LOCKSTEP_ACCOUNTS = 5
_LOCKSTEP_LEADERS = 3

# Additive smoothing: add this many normal viewers to every entry so that small audiences don't produce strong signals.
_PRIOR_VIEWERS = 5
# Lower bound on a signal's estimated scale, since some signals are zero for nearly all legitimate entries.
_MIN_SCALE = 0.1
# Standard threshold for robust z-scores; see Iglewicz and Hoaglin, "How to Detect and Handle Outliers", 1993.
_OUTLIER_Z = 3.5
_NORMAL_IQR = 1.349


def score_entries(
    views: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = DEFAULT_N
) -> DataFrame:
    """Return each item leaderboard entry with its ``SIGNALS``, a ``score`` from 0 to 1 and a ``suspected_cause``.

    ``reloading`` is the log of views per viewer; the other signals are fractions of viewers or views. A score above
    0.5 indicates an outlier. ``suspected_cause`` is the strongest signal for outliers and null otherwise.
    """
    entries = materialize(_build_leaderboard_signals(views, window, n))
    quartiles = entries.agg(
        *(percentile_approx(signal, [0.25, 0.5, 0.75]) for signal in SIGNALS)
    ).first()

    def compute_z_score(signal: str, signal_quartiles: list[float] | None) -> Column:
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        z = (col(signal) - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_SCALE)
        return struct(z.alias("z"), lit(signal).alias("signal"))

    top_signal = greatest(*map(compute_z_score, SIGNALS, quartiles))
    return entries.withColumns(
        {
            "score": 1 / (1 + exp(_OUTLIER_Z - top_signal["z"])),
            "suspected_cause": when(top_signal["z"] > _OUTLIER_Z, top_signal["signal"]),
        }
    )


def suspicion_summary(entries: DataFrame) -> DataFrame:
    """Count the entries in total and per suspected cause."""
    cause_counts = (
        count_if(col("suspected_cause") == signal).alias(f"{signal}_cnt")
        for signal in SIGNALS
    )
    return entries.agg(count("*").alias("entry_cnt"), *cause_counts)


def _build_leaderboard_signals(
    views: DataFrame, window: SlidingWindow, n: int
) -> DataFrame:
    entries = materialize(leaderboard(views, "item_id", window, n))
    top_items = entries.select("item_id", lit(True).alias("leads")).distinct()
    user_views = join_lookup(
        filter_not_null(views, "user_id"), top_items, ["item_id"], "left"
    )
    flags = ["single_purpose", "lockstep"]
    top_item_views = join_lookup(
        user_views.filter("leads"),
        _find_suspicious_accounts(user_views),
        ["user_id"],
        "left",
    ).fillna(False, flags)

    keys = ["item_id", *flags]
    spans = merge_spans(
        count_distinct_spans(top_item_views, keys, "user_id", window),
        keys,
        ["cnt", "distinct_cnt"],
    )
    audience_counts = (
        explode_spans(spans, window)
        .groupBy(WINDOW_END, "item_id")
        .agg(
            F.sum("cnt").alias("known_cnt"),
            F.sum("distinct_cnt").alias("viewer_cnt"),
            *(
                F.sum(when(col(flag), col("distinct_cnt"))).alias(flag)
                for flag in flags
            ),
        )
    )
    smoothed_viewer_cnt = col("viewer_cnt") + _PRIOR_VIEWERS
    return (
        entries.join(audience_counts, [WINDOW_END, "item_id"], "left")
        .fillna(0)
        .select(
            *entries.columns,
            "viewer_cnt",
            log((col("known_cnt") + _PRIOR_VIEWERS) / smoothed_viewer_cnt).alias(
                "reloading"
            ),
            (col("single_purpose") / smoothed_viewer_cnt).alias(
                "single_purpose_accounts"
            ),
            (col("lockstep") / smoothed_viewer_cnt).alias("lockstep_accounts"),
            ((col("cnt") - col("known_cnt")) / (col("cnt") + _PRIOR_VIEWERS)).alias(
                "anonymous_views"
            ),
        )
    )


def _find_suspicious_accounts(views: DataFrame) -> DataFrame:
    """Return the accounts flagged as ``single_purpose`` or ``lockstep``.

    Accounts are grouped by a fingerprint of the leaderboard items they viewed, which avoids pairwise comparisons.
    """
    fingerprint = bit_xor(when(col("leads"), xxhash64("item_id")))
    accounts = materialize(
        views.select("user_id", "item_id", "leads")
        .distinct()
        .groupBy("user_id")
        .agg(
            (count("*") <= _SINGLE_PURPOSE_ITEMS).alias("single_purpose"),
            when(count("leads") >= _LOCKSTEP_LEADERS, fingerprint).alias("fingerprint"),
        )
        .filter(col("single_purpose") | isnotnull("fingerprint"))
    )
    cohorts = (
        filter_not_null(accounts, "fingerprint")
        .groupBy("fingerprint")
        .agg((count("*") >= _LOCKSTEP_ACCOUNTS).alias("lockstep"))
        .filter("lockstep")
    )
    account_flags = join_lookup(accounts, cohorts, ["fingerprint"], "left")
    return account_flags.filter(col("single_purpose") | col("lockstep")).drop(
        "fingerprint"
    )
