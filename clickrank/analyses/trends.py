"""Trend analyses: rank changes, streaks, gains, peaks, traffic spikes and time-decayed popularity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from clickrank.functions.epoch import (
    HOUR,
    MINUTE,
    floor_div,
    to_millis,
    period_number,
    period_start_ms,
)
from clickrank.operators.ranking import DEFAULT_N, rank_runs
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    LAST_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_spans,
    merge_spans,
)

# A weight of 2 ** 256 fits in a double, and a weight of 2 ** -256 is negligible at double precision.
_HALF_LIVES_PER_REBASE = 256


def compute_rank_changes(
    rankings: DataFrame, key: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return keys whose rank changed since the previous window, labelled ``entered``, ``left``, ``up`` or ``down``."""
    current = rankings.select(WINDOW_END, key, "row_num")
    previous = rankings.select(
        (col(WINDOW_END) + to_millis(window.slide)).alias(WINDOW_END),
        key,
        col("row_num").alias("prev_row_num"),
    )
    movement = (
        when(isnull("prev_row_num"), "entered")
        .when(isnull("row_num"), "left")
        .when(col("row_num") < col("prev_row_num"), "up")
        .when(col("row_num") > col("prev_row_num"), "down")
    )
    return (
        previous.join(current, [WINDOW_END, key], "full")
        .withColumn("movement", movement)
        .filter(isnotnull("movement"))
    )


def compute_rank_streaks(
    rankings: DataFrame, key: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per streak of consecutive windows in which a key is on the leaderboard."""
    appearance_num = (
        row_number().over(Window.partitionBy(key).orderBy(WINDOW_END)).cast("bigint")
    )
    return (
        rankings.withColumn(
            "stay", col(WINDOW_END) - appearance_num * to_millis(window.slide)
        )
        .groupBy(key, "stay")
        .agg(
            F.min(WINDOW_END).alias("first_end_ms"),
            F.max(WINDOW_END).alias("last_end_ms"),
            count("*").alias("window_cnt"),
            F.min("row_num").alias("best_row_num"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("stay")
    )


def rank_by_gain(
    events: DataFrame,
    key: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Rank keys by positive ``gain`` in event count over the most recent non-overlapping window."""
    zero = lit(0).cast("bigint")
    current_span = struct(FIRST_WINDOW, LAST_WINDOW, "cnt", zero.alias("prev_cnt"))
    shifted_span = struct(
        (col(FIRST_WINDOW) + window.overlap).alias(FIRST_WINDOW),
        (col(LAST_WINDOW) + window.overlap).alias(LAST_WINDOW),
        zero.alias("cnt"),
        col("cnt").alias("prev_cnt"),
    )
    spans = (
        count_spans(events, [key], window)
        .repartition(key)
        .select(key, inline(array(current_span, shifted_span)))
    )
    runs = merge_spans(spans, [key], ["cnt", "prev_cnt"]).withColumn(
        "gain", col("cnt") - col("prev_cnt")
    )
    return rank_runs(runs.filter(col("gain") > 0), key, window, n, score="gain")


def find_peak_windows(
    events: DataFrame, key: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each key's total event count, peak window (earliest on ties) and number of active windows."""
    spans = count_spans(events, [key], window).repartition(key)
    peak_run = F.min(struct((-col("cnt")).alias("deficit"), FIRST_WINDOW))
    peaks = (
        merge_spans(spans, [key])
        .groupBy(key)
        .agg(
            F.max("cnt").alias("peak_cnt"),
            window.end_ms(peak_run[FIRST_WINDOW]).alias("peak_end_ms"),
            F.sum(col(LAST_WINDOW) - col(FIRST_WINDOW) + 1).alias("window_cnt"),
        )
    )
    return spans.groupBy(key).agg(F.sum("cnt").alias("event_cnt")).join(peaks, key)


def detect_traffic_spikes(
    events: DataFrame,
    key: str,
    slot: timedelta = 5 * MINUTE,
    baseline_slots: int = 12,
    spike_factor: int = 5,
    min_events: int = 5,
) -> DataFrame:
    """Return the time slots in which a key's event count spikes above its rolling baseline.

    A spike has at least ``min_events`` events and at least ``spike_factor`` times the key's mean count over the
    preceding ``baseline_slots`` slots.
    """
    baseline_window = (
        Window.partitionBy(key)
        .orderBy("slot_start_ms")
        .rangeBetween(-baseline_slots * to_millis(slot), -1)
    )
    return (
        events.groupBy(
            key, period_start_ms(unix_millis("ts"), slot).alias("slot_start_ms")
        )
        .agg(count("*").alias("cnt"))
        .withColumn("prior_cnt", coalesce(F.sum("cnt").over(baseline_window), lit(0)))
        .filter(
            (col("cnt") >= min_events)
            & (col("cnt") * baseline_slots >= col("prior_cnt") * spike_factor)
        )
    )


def compute_decayed_popularity(
    events: DataFrame, key: str, half_life: timedelta = HOUR
) -> DataFrame:
    """Compute each key's exponentially decayed event count (``score``) at the end of each of its active clock hours.

    Weighting events relative to a fixed reference time reduces the calculation to a running sum. These weights would
    eventually overflow, so time is split into rebase periods (``era``). Each period has its own reference time and
    carries over the events from the previous period.
    """
    if half_life < MINUTE:
        raise ValueError("the half-life must be at least a minute")
    half_lives_per_hour = HOUR / half_life
    rebase_hours = int(_HALF_LIVES_PER_REBASE / half_lives_per_hour)
    hour = period_number(unix_millis("ts"), HOUR)
    age_ms = ((hour + 1) * to_millis(HOUR) * 1000 - unix_micros("ts")) / 1000
    rebase_period = floor_div(col("hour"), rebase_hours)
    scale_factor = F.pow(
        2.0, (col("hour") - col("era") * rebase_hours) * half_lives_per_hour
    )
    cumulative_window = Window.partitionBy(key, "era").orderBy("hour")
    return (
        events.groupBy(key, hour.alias("hour"))
        .agg(
            count("*").alias("cnt"),
            F.sum(F.pow(0.5, age_ms / to_millis(half_life))).alias("weight"),
        )
        .repartition(key)
        .withColumn("era", explode(array(rebase_period, rebase_period + 1)))
        .withColumn(
            "score",
            F.sum(col("weight") * scale_factor).over(cumulative_window) / scale_factor,
        )
        .filter(col("era") == rebase_period)
        .select(
            key,
            ((col("hour") + 1) * to_millis(HOUR)).alias("hour_end_ms"),
            "cnt",
            "score",
        )
    )
