"""Live leaderboards, published before their windows close and updated incrementally as events arrive.

Each micro-batch commits one version. Its ``ranking`` table contains the daily partitions affected by the batch. Its
``changes`` table contains the rows deleted from the ranking (``is_insert=false``), followed by the rows inserted
(``is_insert=true``). Applying the changelog in order of version and ``is_insert`` never yields two rows for one rank.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from clickrank.functions.epoch import DAY, utc_date
from clickrank.jobs.leaderboards import BEHAVIOR_DELAY
from clickrank.operators.changelog import apply_changes, compute_changelog
from clickrank.operators.hits import ITEM_VIEWS, PAGE_REQUESTS, Hits
from clickrank.operators.parsing import parse_behavior_lines
from clickrank.operators.ranking import DEFAULT_N, rank_runs, top_n
from clickrank.operators.sql import count_views_by_period_in_sql, rank_counts_in_sql
from clickrank.operators.windows import (
    DEFAULT_WINDOW,
    FIRST_WINDOW,
    WINDOW_END,
    SlidingWindow,
    count_spans,
    merge_spans,
    split_spans,
    sum_spans,
)
from clickrank.sources.logs import stream_lines
from clickrank.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from clickrank.storage.versions import VERSION_COL, Version, get_partition_values
from clickrank.storage.workspace import materialize, scratch_space
from clickrank.streaming.job import CATCH_UP, StreamJob, StreamOptions

_ITEM_RANKING_SCHEMA = (
    "item_id BIGINT, cnt BIGINT, window_end_ms BIGINT, row_num BIGINT"
)
_ITEM_CHANGES_SCHEMA = f"is_insert BOOLEAN, {_ITEM_RANKING_SCHEMA}"


class LiveLeaderboard(NamedTuple):
    """The current ``ranking`` and its changelog, ``changes``. Each change records the ``version`` that committed it."""

    ranking: DataFrame
    changes: DataFrame


def log_item_ranking_changes(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    delay: timedelta = BEHAVIOR_DELAY,
    console: bool = False,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Count and rank items from behavior log files in SQL, and write the ranking as a changelog.

    Open-window counts are kept in the state store and emitted in update mode. An item's windows that are finalized
    together share one state row. If ``console`` is set, each change is also printed.
    Returns the ranking rebuilt from the written changelog.
    """
    job = StreamJob(spark, output_folder, options)
    period = window.whole_slides(job.release_every())
    job.require_unchanged(size=window.size, slide=window.slide, period=period, n=n)
    store = job.store("leaderboard")
    events = job.parse(
        stream_lines(spark, input_folder, options.batch_limit), parse_behavior_lines
    )
    counts = count_views_by_period_in_sql(
        job.watermarked(events, delay), window, period
    )

    def upsert_ranking(changed_counts: DataFrame, version: Version) -> None:
        batch_top_n = materialize(
            rank_counts_in_sql(changed_counts, n), version.table("challengers")
        )
        if affected_days := get_partition_values(batch_top_n, _ranking_day(window)):
            old_ranking = store.current(_ITEM_RANKING_SCHEMA, "ranking", affected_days)
            candidates = _select_top_n_candidates(old_ranking, batch_top_n, "item_id")
            new_ranking = store.replace_parts(
                version,
                "ranking",
                rank_counts_in_sql(candidates, n),
                _ranking_day(window),
            )
            _write_changes(compute_changelog(old_ranking, new_ranking), version)

    def print_changes(batch_id: int) -> None:
        changes = store.appended(_ITEM_CHANGES_SCHEMA, "changes", only=[batch_id]).drop(
            VERSION_COL
        )
        for change in changes.orderBy(
            "is_insert", WINDOW_END, "row_num"
        ).toLocalIterator():
            print(tuple(change), flush=True)

    on_commit = print_changes if console else None
    job.commit_batches(
        "leaderboard", counts, upsert_ranking, output_mode="update", on_commit=on_commit
    )
    job.run()
    return apply_changes(
        store.appended(_ITEM_CHANGES_SCHEMA, "changes").drop(VERSION_COL)
    )


def keep_item_leaderboard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    options: StreamOptions = CATCH_UP,
) -> LiveLeaderboard:
    """Maintain an item ranking and its changelog over all behavior events, regardless of lateness."""
    events = BEHAVIOR_EVENTS.stream(spark, input_folder, options.batch_limit)
    return maintain_leaderboard(
        StreamJob(spark, output_folder, options), events, ITEM_VIEWS, window, n
    )


def keep_page_leaderboard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    options: StreamOptions = CATCH_UP,
) -> LiveLeaderboard:
    """Maintain a URL ranking and its changelog over all web requests, regardless of lateness."""
    requests = ACCESS_EVENTS.stream(spark, input_folder, options.batch_limit)
    return maintain_leaderboard(
        StreamJob(spark, output_folder, options), requests, PAGE_REQUESTS, window, n
    )


def maintain_leaderboard(
    job: StreamJob, events: DataFrame, hits: Hits, window: SlidingWindow, n: int
) -> LiveLeaderboard:
    """Upsert the ranking after each micro-batch and record the changes in a changelog.

    Windows never close, so counts are kept in a table alongside the ranking rather than in the state store. They are
    stored as spans, split at day boundaries. Each batch appends its own spans, and only its keys are re-aggregated and
    compared with the previous top N. A ranking row's ``changed_on`` and a change's ``delivery_date`` hold the UTC date
    of the latest ``arrived_at`` in the batch that produced it.
    """
    job.require_unchanged(key=hits.key, size=window.size, slide=window.slide, n=n)
    store, keys = job.store("leaderboard"), [hits.key]
    key_field = f"{hits.key} {events.schema[hits.key].dataType.simpleString()}"
    base_schema = f"{WINDOW_END} BIGINT, {key_field}, cnt BIGINT, row_num BIGINT"
    ranking_schema = f"{base_schema}, changed_on DATE"

    def upsert_ranking(batch: DataFrame, version: Version) -> None:
        latest_arrival_date = batch.agg(
            F.max(utc_date(unix_millis("arrived_at")))
        ).first()[0]
        delivery_date = lit(latest_arrival_date).cast("date")
        with scratch_space(job.spark, "delivery"):
            new_spans = materialize(
                split_spans(
                    count_spans(hits.of(batch), keys, window), window.slides_in(DAY)
                )
            )
            affected_days = store.add_to_parts(
                version,
                "spans",
                new_spans,
                window.day_of(col(FIRST_WINDOW)),
                partial(sum_spans, keys=keys),
            )
            stored_spans = store.current(new_spans.schema, "spans", affected_days).join(
                new_spans, keys, "left_semi"
            )
            batch_top_n = rank_runs(
                merge_spans(new_spans.unionByName(stored_spans), keys),
                hits.key,
                window,
                n,
            )
            old_ranking = store.current(ranking_schema, "ranking", affected_days)
            upserted = (
                top_n(
                    _select_top_n_candidates(old_ranking, batch_top_n, hits.key),
                    [WINDOW_END],
                    hits.key,
                    n,
                )
                .join(old_ranking, [WINDOW_END, hits.key, "cnt", "row_num"], "left")
                .withColumn("changed_on", coalesce("changed_on", delivery_date))
            )
            new_ranking = store.replace_parts(
                version, "ranking", upserted, _ranking_day(window)
            )
        changes = compute_changelog(
            old_ranking.drop("changed_on"), new_ranking.drop("changed_on")
        )
        _write_changes(changes.withColumn("delivery_date", delivery_date), version)

    job.commit_batches(
        "leaderboard",
        events.select(hits.key, hits.column, "ts", "arrived_at"),
        upsert_ranking,
    )
    job.run()
    changes_schema = f"{base_schema}, delivery_date DATE, is_insert BOOLEAN"
    return LiveLeaderboard(
        store.current(ranking_schema, "ranking"),
        store.appended(changes_schema, "changes"),
    )


def _select_top_n_candidates(
    old_ranking: DataFrame, batch_top_n: DataFrame, key: str
) -> DataFrame:
    """Union the previous top N with the top N of the updated keys, keeping the highest count per key and window.

    Counts never decrease, so no other key can enter a window's top N.
    """
    candidates = batch_top_n.unionByName(old_ranking, allowMissingColumns=True)
    return (
        candidates.repartition(WINDOW_END)
        .groupBy(key, WINDOW_END)
        .agg(F.max("cnt").alias("cnt"))
    )


def _ranking_day(window: SlidingWindow) -> Column:
    return window.day_of(window.ending_at(col(WINDOW_END)))


def _write_changes(changes: DataFrame, version: Version) -> None:
    changes.write.partitionBy("is_insert").parquet(version.table("changes"))
