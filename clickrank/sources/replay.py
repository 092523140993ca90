"""Replay archived tables to the streaming jobs in the same format as live traffic.

Rows are only rewritten as log files or successive deliveries (input batches). None is added, modified or dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftleft,
    spark_partition_id,
    unix_millis,
    when,
    xxhash64,
)

from clickrank.functions.epoch import DAY, period_number
from clickrank.storage.files import FileSystemClient
from clickrank.storage.workspace import temporary_folder

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_DELIVERY_COL = "delivery"
_QUANTILES_PER_DELIVERY = 100

Result = TypeVar("Result")


def replay_logs(
    deliveries: Sequence[DataFrame], run_job: Callable[[str, bool], Result]
) -> Result:
    """Write each delivery's ``line`` column to a shared input folder as text files.

    Calls ``run_job(input_path, is_last)`` after each delivery and returns the last run's result.
    """
    with temporary_folder(deliveries[0].sparkSession, "replay") as input_path:
        for delivery_id, lines in enumerate(deliveries, start=1):
            _write_log_files(lines, f"{input_path}/{_DELIVERY_COL}-{delivery_id}")
            result = run_job(input_path, delivery_id == len(deliveries))
        return result


@contextmanager
def as_log_files(lines: DataFrame) -> Iterator[str]:
    """Write the ``line`` column as text files to a temporary folder and yield its path."""
    with temporary_folder(lines.sparkSession, "replay") as folder:
        _write_log_files(lines, f"{folder}/logs")
        yield f"{folder}/logs"


def _write_log_files(lines: DataFrame, folder: str) -> None:
    # Readers strip a file's leading byte order mark (BOM), so prepend another if the first line starts with one.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    bom = when(
        col("starts_file") & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    output_lines = lines.select("line", is_first_line.alias("starts_file")).select(
        concat(bom, "line")
    )
    output_lines.write.option("maxRecordsPerFile", 0).text(folder)


def split_by_file(lines: DataFrame, num_deliveries: int) -> list[DataFrame]:
    """Split ``lines`` by ``file_name`` range into deliveries with roughly equal file counts, keeping files whole."""
    file_names = lines.select("file_name").distinct().orderBy(xxhash64("file_name"))
    sample = sorted(
        row.file_name
        for row in file_names.take(_QUANTILES_PER_DELIVERY * num_deliveries)
    ) or [""]
    boundaries = [
        sample[(len(sample) * i - 1) // num_deliveries]
        for i in range(1, num_deliveries)
    ]
    file_name = col("file_name")
    lower_filters = [lit(True), *(file_name > boundary for boundary in boundaries)]
    upper_filters = [*(file_name <= boundary for boundary in boundaries), lit(True)]
    return [
        lines.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def by_arrival_date() -> Column:
    """Return a delivery ID column with one delivery per UTC date of ``arrived_at``."""
    return period_number(unix_millis("arrived_at"), DAY)


def by_event_time(events: DataFrame, num_deliveries: int = 2) -> Column:
    """Return a delivery ID column that buckets ``events`` by approximate ``ts`` quantile, so no event is late."""
    event_time_ms = unix_millis("ts")
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        events.agg(percentile_approx(event_time_ms, quantiles, 100)).first()[0] or []
    )
    return sum(
        (when(event_time_ms > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )


def replay(
    events: DataFrame, delivery: Column, run_job: Callable[[str, bool], Result]
) -> Result:
    """Publish ``events`` to a folder one delivery at a time, calling ``run_job(input_path, is_last)`` after each.

    Returns the last run's result. The job is stopped while each delivery lands, and runs once even if there are none.
    """
    with held_back(events, delivery) as (input_path, delivery_ids, publish_delivery):
        for delivery_id in delivery_ids:
            publish_delivery(delivery_id)
            if delivery_id != delivery_ids[-1]:
                run_job(input_path, False)
        return run_job(input_path, True)


@contextmanager
def held_back(
    events: DataFrame, delivery: Column
) -> Iterator[tuple[str, list[int], Callable[[int], None]]]:
    """Stage ``events`` partitioned by ``delivery``.

    Yields an empty input folder, the IDs of the non-empty deliveries, and a function that moves one into that folder.
    """
    fs = FileSystemClient(events.sparkSession)
    with temporary_folder(events.sparkSession, "replay") as folder:
        staging_path = f"{folder}/waiting"
        input_path = f"{folder}/inbox"
        events.withColumn(_DELIVERY_COL, delivery).write.partitionBy(
            _DELIVERY_COL
        ).parquet(staging_path)
        fs.make_folder(input_path)
        delivery_ids = fs.numbers(staging_path, _DELIVERY_COL)

        def publish_delivery(delivery_id: int) -> None:
            if delivery_id in delivery_ids:
                fs.rename(
                    f"{staging_path}/{_DELIVERY_COL}={delivery_id}",
                    f"{input_path}/{_DELIVERY_COL}-{delivery_id}",
                )

        yield input_path, delivery_ids, publish_delivery
