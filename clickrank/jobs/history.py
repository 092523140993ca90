"""Historical item counts, rolled up to coarser granularities as they age to limit table size."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_millis, when

from clickrank.functions.epoch import (
    DAY,
    HOUR,
    MINUTE,
    to_epoch_ms,
    to_millis,
    period_number,
)
from clickrank.operators.hits import ITEM_VIEWS
from clickrank.storage.settings import require_unchanged
from clickrank.storage.versions import VersionedFolder, get_partition_values
from clickrank.storage.workspace import materialize, scratch_space

_COUNTS_SCHEMA = "item_id BIGINT, period_start_ms BIGINT, period_min INT, cnt BIGINT"
_BASE_GRANULARITY = 5 * MINUTE


def roll_up_counts(
    events: DataFrame,
    output_folder: str,
    as_of: datetime,
    hourly_after: timedelta = DAY,
    daily_after: timedelta = 2 * DAY,
) -> DataFrame:
    """Add new views to the stored history, and roll up older five-minute counts into hourly and daily counts.

    An hour or UTC day is rolled up once the entire period is older than ``hourly_after`` or ``daily_after``,
    respectively. The rollup reads only stored counts and rewrites only the affected date partitions. Runs are
    idempotent: repeating an ``as_of`` time is a no-op.
    """
    spark = events.sparkSession
    as_of_ms = to_epoch_ms(as_of)
    require_unchanged(
        spark, output_folder, hourly_after=hourly_after, daily_after=daily_after
    )
    store = VersionedFolder(spark, output_folder)
    if store.has(as_of_ms):
        return store.current(_COUNTS_SCHEMA, "counts")
    previous_as_of_ms = max(store.numbers(), default=as_of_ms)
    if as_of_ms < previous_as_of_ms:
        raise ValueError("the history has already been rolled up as of a later time")

    start_ms = col("period_start_ms")
    epoch_day = period_number(start_ms, DAY)
    target_period_minutes = (
        when(
            period_number(start_ms, DAY)
            < (as_of_ms - to_millis(daily_after)) // to_millis(DAY),
            DAY // MINUTE,
        )
        .when(
            period_number(start_ms, HOUR)
            < (as_of_ms - to_millis(hourly_after)) // to_millis(HOUR),
            HOUR // MINUTE,
        )
        .otherwise(_BASE_GRANULARITY // MINUTE)
    )
    views = ITEM_VIEWS.of(events).select(
        "item_id", unix_millis("ts").alias("period_start_ms"), lit(1).alias("cnt")
    )
    candidate_days = range(
        (previous_as_of_ms - to_millis(daily_after)) // to_millis(DAY),
        as_of_ms // to_millis(DAY) + 1,
    )
    counts_to_roll_up = store.current(_COUNTS_SCHEMA, "counts", candidate_days).filter(
        col("period_min") < target_period_minutes
    )

    with scratch_space(spark, "history"), store.commit(as_of_ms) as version:
        new_counts = materialize(_roll_up_counts(views, target_period_minutes))
        stored_counts = store.current(
            _COUNTS_SCHEMA,
            "counts",
            get_partition_values(new_counts.union(counts_to_roll_up), epoch_day),
        )
        store.replace_parts(
            version,
            "counts",
            _roll_up_counts(new_counts.union(stored_counts), target_period_minutes),
            epoch_day,
        )
    return store.current(_COUNTS_SCHEMA, "counts")


def _roll_up_counts(counts: DataFrame, period_minutes: Column) -> DataFrame:
    start_ms = col("period_start_ms") - pmod(
        "period_start_ms", period_minutes * to_millis(MINUTE)
    )
    periods = counts.select(
        "item_id",
        start_ms.alias("period_start_ms"),
        period_minutes.alias("period_min"),
        "cnt",
    )
    return periods.groupBy("item_id", "period_start_ms", "period_min").agg(
        F.sum("cnt").alias("cnt")
    )
