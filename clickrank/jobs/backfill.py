"""Batch backfill of reports from complete historical logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from clickrank.operators.hits import ITEM_VIEWS
from clickrank.operators.parsing import OnMalformed, parse_behavior_lines
from clickrank.operators.ranking import DEFAULT_N, leaderboard
from clickrank.operators.reports import leaderboard_reports
from clickrank.operators.windows import DEFAULT_WINDOW, WINDOW_END, SlidingWindow
from clickrank.sources.logs import read_lines
from clickrank.storage.files import FileSystemClient
from clickrank.storage.workspace import materialize


def backfill_item_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    window: SlidingWindow = DEFAULT_WINDOW,
    n: int = DEFAULT_N,
    zone: str = "UTC",
    on_malformed: OnMalformed = OnMalformed.QUARANTINE,
) -> DataFrame:
    """Write a report for every window in a folder of behavior logs, with dates in time zone ``zone``.

    The ``current`` folder contains the tables ``reports`` (Parquet), ``text`` (one UTF-8 file per ``report_date``,
    sorted by window) and ``quarantine``. A rerun replaces it only once the new output is complete. The previous output
    is archived in ``_replaced``, which readers of the output folder ignore.
    """
    parsed = parse_behavior_lines(
        read_lines(spark, input_folder), strict=on_malformed == OnMalformed.FAIL
    )
    reports = leaderboard_reports(
        leaderboard(ITEM_VIEWS.of(parsed.events), "item_id", window, n), zone=zone
    )
    fs = FileSystemClient(spark)
    current_folder = f"{output_folder}/current"
    archive_folder = f"{output_folder}/_replaced"
    with fs.temporary_folder(output_folder, "_pending") as staging_folder:
        _write_text(
            materialize(reports, f"{staging_folder}/reports"), f"{staging_folder}/text"
        )
        if on_malformed == OnMalformed.QUARANTINE:
            parsed.rejects.write.parquet(f"{staging_folder}/quarantine")
        if fs.exists(current_folder):
            fs.make_folder(archive_folder)
            fs.rename(
                current_folder,
                f"{archive_folder}/run={max(fs.numbers(archive_folder, 'run'), default=-1) + 1}",
            )
        fs.rename(staging_folder, current_folder)
    return spark.read.schema(reports.schema).parquet(f"{current_folder}/reports")


def _write_text(reports: DataFrame, folder: str) -> None:
    # Strip the report's trailing newline, because the text writer appends one to every row.
    text = regexp_replace("report", r"\n\z", "")
    sorted_reports = reports.repartition("report_date").sortWithinPartitions(
        "report_date", WINDOW_END
    )
    sorted_reports.select("report_date", text).write.partitionBy("report_date").text(
        folder
    )
