"""Per-window rankings, ordered by score descending with ties broken by key ascending.

A single window can contain a large share of all keys, so these operators never shuffle a whole window to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from clickrank.operators.ordered import with_range_bucket
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    LAST_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_runs,
    explode_spans,
    split_spans,
    sum_by_window,
)

DEFAULT_N = 5

# Above this overlap, splitting runs into shorter spans prunes enough rows to justify an extra shuffle.
_LONG_RUN_WINDOWS = 32

# Number of consecutive windows that share one sort in a full ranking, each with its own running sum.
_RANKING_BLOCK_SIZE = 16


def top_n(
    df: DataFrame, partition_cols: Sequence[str], key: str, n: int, score: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``row_num``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")
    rank_spec = Window.partitionBy(*partition_cols).orderBy(desc(score), key)
    return (
        df.withColumn("row_num", row_number().over(rank_spec))
        .filter(col("row_num") <= n)
        .withColumn("row_num", col("row_num").cast("bigint"))
    )


def leaderboard(
    events: DataFrame,
    key: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys by event count for each window and ``within`` group.

    The output columns are ``window_end_ms``, the ``within`` columns, ``key``, ``cnt`` and ``row_num``.
    """
    return rank_runs(count_runs(events, [*within, key], window), key, window, n, within)


def rank_runs(
    runs: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    within: Sequence[str] = (),
    score: str = "cnt",
) -> DataFrame:
    """Return the top ``n`` runs per window as ``window_end_ms``, the non-span columns of ``runs``, and ``row_num``.

    A run outranked by ``n`` runs with the same span cannot reach the top ``n`` of any window. Pruning those first
    bounds the row count in terms of the number of windows, regardless of key cardinality.
    """

    def prune_runs(candidates: DataFrame) -> DataFrame:
        return top_n(
            candidates, [FIRST_WINDOW, LAST_WINDOW, *within], key, n, score
        ).drop("row_num")

    runs = prune_runs(runs)
    if window.overlap > _LONG_RUN_WINDOWS:
        runs = prune_runs(split_spans(runs, math.isqrt(window.overlap)))
    ranked = top_n(explode_spans(runs, window), [WINDOW_END, *within], key, n, score)
    return ranked.select(WINDOW_END, *ranked.drop(WINDOW_END).columns)


def build_leaderboard_with_ties(
    events: DataFrame,
    key: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Return each window's top ``n`` keys including ties, with the rank in ``place`` and the tie size in ``tied_cnt``.

    Ranks are computed from a histogram of the counts, so tied keys are never sorted, however many there are.
    """
    runs = count_runs(events, [key], window).withColumn(
        "level", struct(FIRST_WINDOW, LAST_WINDOW, "cnt")
    )
    histogram = runs.groupBy("level", FIRST_WINDOW, LAST_WINDOW, "cnt").agg(
        count("*").alias("key_cnt")
    )
    rank_spec = Window.partitionBy(WINDOW_END).orderBy(desc("cnt"))
    num_keys_at_or_above = F.sum("key_cnt").over(
        rank_spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    num_keys_above = coalesce(
        F.sum("key_cnt").over(rank_spec.rangeBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    ranks = (
        explode_spans(histogram, window)
        .select(
            "level",
            WINDOW_END,
            (num_keys_above + 1).alias("place"),
            (num_keys_at_or_above - num_keys_above).alias("tied_cnt"),
        )
        .filter(col("place") <= n)
    )
    return runs.join(ranks, "level").select(WINDOW_END, key, "cnt", "place", "tied_cnt")


def rank_all_keys(
    events: DataFrame, key: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Rank every key in every window, like ``leaderboard`` without a limit. ``key`` must be numeric.

    Most keys share the lowest few counts, so each window is partitioned by both count and key range to avoid skew.
    A histogram gives each partition's rank offset: the number of keys ranked before it. The offset is added as a
    null-key row that sorts first, so a running sum within the partition yields the ranks. Rows are shuffled and
    sorted as runs, and only exploded afterwards.
    """
    runs = with_range_bucket(count_runs(events, [key], window), key, like=events)
    runs = runs.withColumn("key_cnt", lit(1).cast("bigint"))
    offset_spec = Window.partitionBy(WINDOW_END).orderBy(desc("cnt"), "bucket")
    window_index = window.ending_at(col(WINDOW_END))
    rank_offsets = sum_by_window(
        runs, ["key_cnt"], window, by=["cnt", "bucket"]
    ).select(
        "cnt",
        "bucket",
        window_index.alias(FIRST_WINDOW),
        window_index.alias(LAST_WINDOW),
        F.sum("key_cnt")
        .over(offset_spec.rowsBetween(Window.unboundedPreceding, -1))
        .alias("key_cnt"),
    )
    block_start = col(FIRST_WINDOW) - pmod(col(FIRST_WINDOW), lit(_RANKING_BLOCK_SIZE))
    rank_spec = Window.partitionBy("block_start", "cnt", "bucket").orderBy(
        asc_nulls_first(key)
    )

    def build_rank_column(window_offset: int) -> Column:
        covers_window = (col("block_start") + window_offset).between(
            col(FIRST_WINDOW), col(LAST_WINDOW)
        )
        return F.sum(when(covers_window, col("key_cnt"))).over(
            rank_spec.rowsBetween(Window.unboundedPreceding, 0)
        )

    # Repartition and sort explicitly, or Spark would project each running sum's input first and shuffle and sort them all.
    # Shuffle the span length instead of the last window: it has lower cardinality and compresses better.
    ranked = (
        split_spans(runs, _RANKING_BLOCK_SIZE)
        .unionByName(rank_offsets, allowMissingColumns=True)
        .select(
            key,
            FIRST_WINDOW,
            (col(LAST_WINDOW) - col(FIRST_WINDOW) + 1).alias("length"),
            "cnt",
            "bucket",
            "key_cnt",
        )
        .repartition(block_start, "cnt", "bucket")
        .withColumns(
            {
                "block_start": block_start,
                LAST_WINDOW: col(FIRST_WINDOW) + col("length") - 1,
            }
        )
        .sortWithinPartitions("block_start", "cnt", "bucket", asc_nulls_first(key))
        .withColumn("ranks", array(*map(build_rank_column, range(_RANKING_BLOCK_SIZE))))
        .filter(isnotnull(key))
    )
    rank = get("ranks", (window_index - col("block_start")).cast("int"))
    return explode_spans(ranked, window).select(
        WINDOW_END, key, "cnt", rank.alias("row_num")
    )
