"""Read text log files as rows of ``file_name`` (the full path) and ``line``."""

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from clickrank.operators.joins import join_lookup
from clickrank.sources.tables import file_stream
from clickrank.storage.workspace import materialize

FILES_PER_GROUP = 20_000


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively read all lines from the files at or under ``paths``."""
    return spark.read.text(paths, recursiveFileLookup=True).select(
        _file_name(), col("value").alias("line")
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from the files that land under ``folder``, at most ``max_files`` files per micro-batch."""
    return (
        file_stream(spark, max_files)
        .text(folder)
        .select(_file_name(), col("value").alias("line"))
    )


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines like ``read_lines``, adding the 1-based line number within each file as ``line_no``.

    Large files are read in splits by multiple tasks. Each task numbers its own lines, which are then offset by the
    line counts of the preceding splits, so no file is ever sorted or shuffled into a single task.
    """
    lines = materialize(
        spark.read.text(paths, recursiveFileLookup=True).select(
            _file_name(),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = coalesce(F.sum("line_cnt").over(preceding_splits), lit(0))
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("line_cnt"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "split",
            (preceding_line_count + 1 - col("first_position")).alias("shift"),
        )
    )
    return join_lookup(lines, split_offsets, ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line"
    )


def list_new_files(
    spark: SparkSession, folder: str, known: DataFrame
) -> Iterator[list[str]]:
    """Yield the paths under ``folder`` whose ``file_name`` is not in ``known``, in one or more bounded batches."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(_file_name())
    )
    new_uris = (
        row.file_name
        for row in listing.join(known, "file_name", "left_anti").toLocalIterator()
    )
    yield escape_glob_paths(islice(new_uris, FILES_PER_GROUP))
    while batch := escape_glob_paths(islice(new_uris, FILES_PER_GROUP)):
        yield batch


def escape_glob_paths(uris: Iterable[str]) -> list[str]:
    """Decode file URIs and escape glob characters so that Spark treats them as literal paths."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]


def _file_name() -> Column:
    return col("_metadata.file_path").alias("file_name")
