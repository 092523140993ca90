"""Load log files with all-or-nothing validation per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from clickrank.operators.joins import join_materialized_lookup
from clickrank.operators.parsing import LineParser
from clickrank.sources.logs import read_numbered_lines, list_new_files
from clickrank.storage.versions import VERSION_COL, VersionedFolder
from clickrank.storage.workspace import materialize, scratch_space, temporary_folder

_MANIFEST_SCHEMA = "file_name STRING, line_cnt BIGINT, bad_cnt BIGINT, first_bad_line_no BIGINT, accepted BOOLEAN, loaded_cnt BIGINT"


def load_folder_strictly(
    spark: SparkSession, input_folder: str, output_folder: str, parser: LineParser
) -> DataFrame:
    """Load or reject each new file in a folder as a whole, and return the manifest of all files processed so far."""
    for files in list_new_files(
        spark, input_folder, read_manifest(spark, output_folder)
    ):
        with scratch_space(spark, "numbered-lines"):
            load_files_strictly(
                read_numbered_lines(spark, files), output_folder, parser
            )
    return read_manifest(spark, output_folder)


def load_files_strictly(
    lines: DataFrame, output_folder: str, parser: LineParser
) -> DataFrame:
    """Load rows of ``file_name``, ``line_no`` and ``line``, rejecting an entire file if any line is malformed.

    Accepted files go to the ``events`` table, rejected files to ``quarantine``, and each file's status to ``manifest``.
    The three tables are committed atomically. Each file name is processed only once, so a corrected file needs a new
    name. Returns the manifest of all runs.
    """
    spark = lines.sparkSession
    store = VersionedFolder(spark, output_folder)
    if store.versions():
        processed_files = read_manifest(spark, output_folder).select("file_name")
        lines = join_materialized_lookup(
            lines, processed_files, ["file_name"], "left_anti"
        )

    with temporary_folder(
        spark, "strict-load"
    ) as temp_folder, store.commit() as version:
        validation_results = materialize(
            _validate_files(parser(lines).rows), f"{temp_folder}/verdicts"
        )
        rejected_files = validation_results.filter(~col("accepted")).select("file_name")
        join_materialized_lookup(
            lines, rejected_files, ["file_name"], "left_semi"
        ).write.parquet(version.table("quarantine"))
        accepted_lines = join_materialized_lookup(
            lines, rejected_files, ["file_name"], "left_anti"
        )
        events = materialize(parser(accepted_lines).events, version.table("events"))
        loaded_counts = events.groupBy("file_name").agg(count("*").alias("loaded_cnt"))
        manifest = validation_results.join(loaded_counts, "file_name", "left").fillna(
            0, ["loaded_cnt"]
        )
        manifest.write.parquet(version.table("manifest"))
    return read_manifest(spark, output_folder)


def read_manifest(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the load status of every file processed so far."""
    return (
        VersionedFolder(spark, output_folder)
        .appended(_MANIFEST_SCHEMA, "manifest")
        .drop(VERSION_COL)
    )


def _validate_files(parsed_rows: DataFrame) -> DataFrame:
    return (
        parsed_rows.groupBy("file_name")
        .agg(
            count("*").alias("line_cnt"),
            count("reason").alias("bad_cnt"),
            F.min(when(isnotnull("reason"), col("line_no"))).alias("first_bad_line_no"),
        )
        .withColumn("accepted", col("bad_cnt") == 0)
    )
