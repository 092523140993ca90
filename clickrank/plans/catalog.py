"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickrank.plans import (
    estimates,
    event_streams,
    ingestion,
    journeys,
    late_data,
    learning,
    log_jobs,
    rankings,
    trends,
)

_MODULES = [
    log_jobs,
    ingestion,
    rankings,
    trends,
    journeys,
    event_streams,
    late_data,
    estimates,
    learning,
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def query(
    spark: SparkSession, name: str, data_folder: str, save_to: str | None = None
) -> DataFrame:
    """Run a predefined query over a folder of stored tables, optionally writing the result to ``save_to`` as Parquet."""
    result = QUERIES[name](spark, data_folder)
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return spark.read.parquet(save_to)
