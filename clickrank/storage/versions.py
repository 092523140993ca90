"""Versioned job output with atomic commits.

A run or micro-batch writes its tables to a hidden staging folder, which is then renamed to ``version=<n>``. Readers
never see a partial commit, a failed commit leaves no output, and a retry can detect that its version already exists.
Versions are immutable and never deleted. Like Spark's streaming checkpoints, this requires atomic file system renames.

A table that is updated by partition has a small index of the segments in each partition. Readers need only the latest
index, regardless of the number of versions.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from clickrank.storage.files import FileSystemClient

VERSION_COL = "version"
PARTITION_COL = "part"

Schema = StructType | str


class Version(NamedTuple):
    """A committed or staged version. A version with a single table stores it directly at ``path``."""

    number: int
    path: str

    def table(self, name: str | None) -> str:
        return _table_path(self.path, name)


class _PartitionSegment(NamedTuple):
    """Index entry for the rows that one version wrote to one partition."""

    version: int
    row_cnt: int


class VersionedFolder:
    """Parquet tables laid out as ``<folder>/version=<n>/table=<name>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._folder = folder
        self._numbers: list[int] = []

    def version(self, number: int) -> Version:
        return Version(number, f"{self._folder}/{VERSION_COL}={number}")

    def numbers(self) -> list[int]:
        """Return the committed version numbers, ascending. The listing is cached; later calls probe for newer ones."""
        self._numbers = self._numbers or self._files.numbers(self._folder, VERSION_COL)
        while self._numbers and self.has(self._numbers[-1] + 1):
            self._numbers.append(self._numbers[-1] + 1)
        return self._numbers

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(map(self.version, self.numbers()))

    def pattern(self, table: str | None = None) -> str:
        """Return a glob pattern that matches a table in every committed version."""
        return _table_path(f"{self._folder}/{VERSION_COL}=*", table)

    def has(self, number: int) -> bool:
        return self._files.exists(self.version(number).path)

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Version]:
        """Yield a staged version to write to. On success, commit it as version ``number``, by default the next one."""
        if number is None:
            number = next((version.number + 1 for version in self._newest_first()), 0)
        with self._files.temporary_folder(self._folder, "_pending") as staging_folder:
            staged = Version(number, f"{staging_folder}/draft")
            yield staged
            self._files.rename(staged.path, self.version(number).path)
        if self._numbers and self._numbers[-1] < number:
            self._numbers.append(number)

    def appended(
        self,
        schema: Schema,
        table: str | None = None,
        only: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the rows appended to a table by all versions, or those in ``only``, with a ``version`` column."""
        candidates = (
            [self.pattern(table)]
            if only is None
            else (self.version(number).table(table) for number in only)
        )
        paths = list(filter(self._files.any_match, candidates))
        return self._read(
            paths,
            StructType([*_parse_schema(schema), StructField(VERSION_COL, LongType())]),
        )

    def latest(self, schema: Schema, table: str | None = None) -> DataFrame:
        """Read the latest snapshot of a table that every version rewrites in full."""
        return self._read(
            [self.version(number).table(table) for number in self.numbers()[-1:]],
            schema,
        )

    def current(
        self, schema: Schema, table: str, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table maintained by ``replace_parts`` or ``add_to_parts``, optionally pruned to ``parts``."""
        index = {
            part: segments
            for part, segments in self._index(table).items()
            if parts is None or part in parts
        }
        return self._read_pieces(schema, table, index)

    def replace_parts(
        self, staged: Version, table: str, df: DataFrame, partition_expr: Column
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and read them back. Other partitions are unchanged."""
        written_df = _write_partitions(df, partition_expr, staged.table(table))
        replaced = {
            part: [_PartitionSegment(staged.number, 0)]
            for part in self._files.numbers(staged.table(table), PARTITION_COL)
        }
        self._files.write_text(
            _index_path(staged, table), json.dumps(self._index(table) | replaced)
        )
        return written_df

    def add_to_parts(
        self,
        staged: Version,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> set[int]:
        """Append a materialized ``df`` to a table whose readers sum rows by key. Return the affected partitions.

        ``combine`` compacts the new rows with only those earlier segments that are at most twice their size. A small
        batch therefore does not rewrite a large partition, and the number of segments per partition stays logarithmic.
        """
        index, to_compact = self._index(table), {}
        for part, row_cnt in (
            df.select(partition_expr.alias(PARTITION_COL))
            .groupBy(PARTITION_COL)
            .count()
            .collect()
        ):
            segments, to_compact[part] = index.setdefault(part, []), []
            while segments and segments[-1].row_cnt <= 2 * row_cnt:
                to_compact[part].append(segments.pop())
                row_cnt += to_compact[part][-1].row_cnt
            segments.append(_PartitionSegment(staged.number, row_cnt))
        if any(to_compact.values()):
            df = combine(
                df.unionByName(self._read_pieces(df.schema, table, to_compact))
            )
        _write_partitions(df, partition_expr, staged.table(table))
        self._files.write_text(_index_path(staged, table), json.dumps(index))
        return set(to_compact)

    def _newest_first(self) -> Iterator[Version]:
        return map(self.version, reversed(self.numbers()))

    def _index(self, table: str) -> dict[int, list[_PartitionSegment]]:
        for version in self._newest_first():
            if self._files.exists(path := _index_path(version, table)):
                index = json.loads(self._files.read_text(path))
                return {
                    int(part): list(map(_PartitionSegment._make, segments))
                    for part, segments in index.items()
                }
        return {}

    def _read_pieces(
        self, schema: Schema, table: str, index: dict[int, list[_PartitionSegment]]
    ) -> DataFrame:
        folders = [
            (self.version(segment.version), part)
            for part, segments in index.items()
            for segment in segments
        ]
        return self._read(
            [
                f"{version.table(table)}/{PARTITION_COL}={part}"
                for version, part in folders
            ],
            schema,
        )

    def _read(self, paths: list[str], schema: Schema) -> DataFrame:
        schema = _parse_schema(schema)
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
            .select(*schema.names)
        )


def _table_path(version_path: str, table: str | None) -> str:
    return version_path if table is None else f"{version_path}/table={table}"


def _parse_schema(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _index_path(version: Version, table: str) -> str:
    return f"{version.table(table)}/_parts.json"


def _write_partitions(df: DataFrame, partition_expr: Column, path: str) -> DataFrame:
    df.withColumn(PARTITION_COL, partition_expr).write.partitionBy(
        PARTITION_COL
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def get_partition_values(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition values in ``df``. Partitions are calendar days, so the result stays small."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}
