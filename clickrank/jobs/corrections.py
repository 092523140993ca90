"""Jobs that publish leaderboards from on-time views and correct them for late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, greatest, unix_millis

from clickrank.functions.epoch import DAY, period_number
from clickrank.operators.hits import ITEM_VIEWS
from clickrank.operators.ranking import DEFAULT_N, leaderboard, rank_runs
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    LAST_WINDOW,
    WINDOW_END,
    SlidingWindow,
    merge_spans,
)
from clickrank.storage.settings import require_unchanged
from clickrank.storage.versions import (
    VERSION_COL,
    VersionedFolder,
    get_partition_values,
)
from clickrank.storage.workspace import materialize, temporary_folder

_LEADERBOARD_SCHEMA = "window_end_ms BIGINT, item_id BIGINT, cnt BIGINT, row_num BIGINT"
_RANK_KEY = [WINDOW_END, "row_num"]


def publish_boards(
    events: DataFrame,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Write each window's leaderboard using only the views that had arrived by the end of that window."""
    spark = events.sparkSession
    require_unchanged(spark, output_folder, size=window.size, slide=window.slide, n=n)
    first_open_window = window.first_ending_after(
        unix_millis(greatest("ts", "arrived_at"))
    )
    spans = (
        ITEM_VIEWS.of(events)
        .groupBy(
            "item_id",
            first_open_window.alias(FIRST_WINDOW),
            window.last_started_by(unix_millis("ts")).alias(LAST_WINDOW),
        )
        .agg(count("*").alias("cnt"))
        .filter(col(FIRST_WINDOW) <= col(LAST_WINDOW))
    )
    leaderboards = rank_runs(merge_spans(spans, ["item_id"]), "item_id", window, n)
    store = VersionedFolder(spark, output_folder)
    with store.commit() as version:
        store.replace_parts(version, "boards", leaderboards, _window_end_day())
    return read_leaderboards(spark, output_folder)


def repair_boards(
    events: DataFrame,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Reconcile the stored leaderboards against all views, and return the audit table of all corrections to date.

    A correction is recorded for each rank whose item or count was wrong or missing. Only daily partitions with
    corrections are rewritten, and nothing is committed if there are none.
    """
    spark = events.sparkSession
    require_unchanged(spark, output_folder, size=window.size, slide=window.slide, n=n)
    store = VersionedFolder(spark, output_folder)
    stored = read_leaderboards(spark, output_folder)
    published = stored.withColumnsRenamed(
        {"item_id": "published_item_id", "cnt": "published_cnt"}
    )
    is_unchanged = equal_null("item_id", "published_item_id") & equal_null(
        "cnt", "published_cnt"
    )
    differences = (
        leaderboard(ITEM_VIEWS.of(events), "item_id", window, n)
        .join(published, _RANK_KEY, "left")
        .filter(~is_unchanged)
        .select(*_RANK_KEY, "published_item_id", "published_cnt", "item_id", "cnt")
    )
    with temporary_folder(spark, "repair") as temp_folder:
        corrections = materialize(differences, f"{temp_folder}/corrections")
        if affected_days := get_partition_values(corrections, _window_end_day()):
            unchanged = store.current(stored.schema, "boards", affected_days).join(
                corrections, _RANK_KEY, "left_anti"
            )
            with store.commit() as version:
                corrections.write.parquet(version.table("corrections"))
                store.replace_parts(
                    version,
                    "boards",
                    unchanged.unionByName(corrections.select(*unchanged.columns)),
                    _window_end_day(),
                )
    return store.appended(differences.schema, "corrections").drop(VERSION_COL)


def read_leaderboards(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the stored leaderboards with all corrections applied."""
    return VersionedFolder(spark, output_folder).current(_LEADERBOARD_SCHEMA, "boards")


def _window_end_day() -> Column:
    return period_number(col(WINDOW_END), DAY)
