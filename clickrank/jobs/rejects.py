"""Quarantine malformed log lines so that their upstream producers can be fixed."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.parsing import LineParser
from clickrank.sources.logs import read_numbered_lines
from clickrank.storage.versions import VersionedFolder


def quarantine_folder(
    spark: SparkSession, input_folder: str, output_folder: str, parser: LineParser
) -> DataFrame:
    """Quarantine every malformed line in a log folder with its file name, line number and rejection reason."""
    return quarantine_lines(
        read_numbered_lines(spark, input_folder), output_folder, parser
    )


def quarantine_lines(
    lines: DataFrame, output_folder: str, parser: LineParser
) -> DataFrame:
    """Commit the malformed rows of ``lines`` as a new table version, unchanged except for an added ``reason``."""
    store = VersionedFolder(lines.sparkSession, output_folder)
    rejects = parser(lines).rejects
    with store.commit() as version:
        rejects.write.parquet(version.path)
    return store.latest(rejects.schema)
