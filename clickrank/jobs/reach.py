"""Estimate cumulative reach per category from stored viewer sketches."""

from pyspark.sql import DataFrame

from clickrank.analyses.estimates import (
    estimate_category_reach,
    build_daily_viewer_sketches,
)
from clickrank.operators.hits import ITEM_VIEWS
from clickrank.storage.versions import VersionedFolder


def add_to_reach(events: DataFrame, output_folder: str) -> DataFrame:
    """Append daily viewer sketches for new behavior events and return the cumulative reach.

    Earlier events are never reprocessed. Sketches are merged by set union, so adding the same events is idempotent.
    """
    store = VersionedFolder(events.sparkSession, output_folder)
    sketches = build_daily_viewer_sketches(ITEM_VIEWS.of(events))
    with store.commit() as version:
        sketches.write.parquet(version.path)
    return estimate_category_reach(store.appended(sketches.schema))
