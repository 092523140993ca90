"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is an ordered list of Parquet files recorded in a manifest. A minimum-cost flow determines how many bytes move
from each source shard to each target shard, and each transfer is one contiguous block of the source. Files contained in
a block are just reassigned in the manifest. Only files that span a block boundary are rewritten, without a shuffle.

Like Spark's own file listing, planning uses one entry per file. Existing files are never modified or deleted.

A row's size is the UTF-8 byte length of its ``text`` (zero if null) plus one. Ids are ignored, duplicate texts remain
separate rows, and all columns are preserved.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    floor,
    get,
    octet_length,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.llm.columns import null_to_empty
from clickrank.llm.transfers import Transfer, plan_min_cost_transfers
from clickrank.operators.joins import join_materialized_lookup
from clickrank.sources.logs import escape_glob_paths
from clickrank.storage.workspace import materialize, scratch_space

_MANIFEST_SCHEMA = "shard int, file string, n_rows long, n_bytes long"
_ROWS_PER_CHUNK = 100


class ShardFile(NamedTuple):
    shard: int
    file: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class ShardedTable:
    """The files of a corpus, ordered by shard and path."""

    spark: SparkSession
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, n_shards: int) -> "ShardedTable":
        """Register an unpartitioned Parquet table in place, assigning files round-robin to at most ``n_shards``."""
        df = spark.read.parquet(path)
        files = [
            ShardFile(index % n_shards, *entry)
            for index, entry in enumerate(_collect_file_stats(df))
        ]
        return cls(spark, df.schema, sorted(files))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ShardedTable":
        """Load the table that ``reshard`` wrote to ``folder``."""
        files = sorted(
            map(ShardFile._make, spark.read.parquet(f"{folder}/manifest").collect())
        )
        return cls(spark, spark.read.parquet(f"{folder}/schema").schema, files)

    def sizes(self) -> list[int]:
        """Return each shard's size in bytes, up to the last non-empty shard."""
        sizes = [0] * (max((entry.shard for entry in self.files), default=-1) + 1)
        for entry in self.files:
            sizes[entry.shard] += entry.n_bytes
        return sizes

    def even_capacities(self, n_shards: int) -> list[int]:
        """Return the smallest equal capacities that fit the table into ``n_shards`` shards."""
        return [-(-sum(self.sizes()) // n_shards)] * n_shards

    def rows(self) -> DataFrame:
        """Return each row as a ``doc`` struct, with its ``shard`` and consecutive zero-based ``slot`` in that shard."""
        shard_row_counts, file_offsets = Counter(), []
        for entry in self.files:
            file_offsets.append(
                (entry.file, entry.shard, shard_row_counts[entry.shard])
            )
            shard_row_counts[entry.shard] += entry.n_rows
        file_offsets = _create_dataframe(
            self.spark, file_offsets, "file string, shard int, first_slot long"
        )
        rows = join_materialized_lookup(
            _with_row_location(self._read([entry.file for entry in self.files])),
            file_offsets,
            ["file"],
        )
        return rows.select(
            "shard", (col("first_slot") + col("row_index")).alias("slot"), "doc"
        )

    def reshard(
        self,
        folder: str,
        capacities: Sequence[int],
        costs: Sequence[Sequence[int]] | None = None,
    ) -> "ShardedTable":
        """Reshard to the given ``capacities`` in bytes, writing the changed files and a manifest to a new ``folder``.

        Rows are never split: each is assigned to the block containing its midpoint. A shard can therefore deviate from
        its planned size by half a row at either end of each block. See ``plan_min_cost_transfers`` for ``costs``.
        """
        files, files_to_split = [], []
        for entry, split_offsets, target_shards in _blocks_by_file(
            self.files, plan_min_cost_transfers(self.sizes(), capacities, costs)
        ):
            if split_offsets:
                files_to_split.append((entry.file, split_offsets, target_shards))
            else:
                files.append(entry._replace(shard=target_shards[0]))
        if files_to_split:
            files += self._rewrite(files_to_split, f"{folder}/files")
        self._read([]).write.parquet(f"{folder}/schema")
        _create_dataframe(self.spark, files, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
        return ShardedTable(self.spark, self.schema, sorted(files))

    def _rewrite(
        self, files_to_split: list[tuple[str, list[int], list[int]]], folder: str
    ) -> list[ShardFile]:
        shard_column = "shard"
        while shard_column in map(str.lower, self.schema.names):
            shard_column += "_"
        with scratch_space(self.spark, "row-sizes"):
            blocks = (
                self._first_rows(files_to_split)
                .groupBy("file")
                .agg(sort_array(collect_list("block")))
                .collect()
            )
        # Each transfer splits at most one file, so the broadcast plan scales with shard count, not data size.
        plan = broadcast(
            _create_dataframe(
                self.spark,
                blocks,
                "file string, blocks array<struct<first_row: long, shard: int>>",
            )
        )
        rows = _with_row_location(self._read([file for file, _ in blocks])).join(
            plan, "file"
        )
        started_blocks = F.filter(
            "blocks", lambda block: block["first_row"] <= col("row_index")
        )
        target_shard = element_at(started_blocks, -1)["shard"].alias(shard_column)
        rows.select("doc.*", target_shard).write.partitionBy(shard_column).parquet(
            folder
        )

        written_rows = self.spark.read.schema(self.schema).parquet(
            folder, recursiveFileLookup=True
        )
        return [
            ShardFile(int(re.search(r"=(\d+)/[^/]+$", entry[0])[1]), *entry)
            for entry in _collect_file_stats(written_rows)
        ]

    def _first_rows(
        self, files_to_split: list[tuple[str, list[int], list[int]]]
    ) -> DataFrame:
        """Find each ``block``'s first row in its file. Sizes are summed in chunks so no file has to fit in one task."""
        rows = _with_row_location(self._read([file for file, _, _ in files_to_split]))
        chunk = floor(col("row_index") / _ROWS_PER_CHUNK).alias("chunk")
        row_sizes = materialize(
            rows.select(
                "file", "row_index", chunk, row_size(col("doc.text")).alias("size")
            )
        )

        file_window = Window.partitionBy("file").orderBy("chunk")
        chunk_window = Window.partitionBy("file", "chunk").orderBy("row_index")
        chunk_start = F.sum(F.sum("size")).over(file_window) - F.sum("size")
        chunk_offsets = row_sizes.groupBy("file", "chunk").agg(
            chunk_start.alias("before")
        )
        midpoint = col("before") + F.sum("size").over(chunk_window) - col("size") / 2
        row_midpoints = row_sizes.join(chunk_offsets, ["file", "chunk"]).withColumn(
            "middle", midpoint
        )

        plan = _create_dataframe(
            self.spark,
            files_to_split,
            "file string, cuts array<long>, shards array<int>",
        )
        target_shard = get(
            "shards",
            size(F.filter("cuts", lambda split_offset: split_offset <= col("middle"))),
        )
        return (
            join_materialized_lookup(row_midpoints, plan, ["file"])
            .withColumn("shard", target_shard)
            .groupBy("file", "shard")
            .agg(struct(F.min("row_index").alias("first_row"), "shard").alias("block"))
        )

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*escape_glob_paths(files))


def row_size(text: Column) -> Column:
    return octet_length(null_to_empty(text)).cast("long") + 1


def _blocks_by_file(
    files: list[ShardFile], transfers: list[Transfer]
) -> Iterator[tuple[ShardFile, list, list]]:
    """Yield each file with the offsets of the block boundaries inside it and the target shard of each split."""
    transfers_by_source = defaultdict(list)
    for transfer in sorted(
        transfers, key=lambda transfer: transfer.new != transfer.old
    ):
        transfers_by_source[transfer.old].append(transfer)
    block_ends = {
        source: list(accumulate(block.n_bytes for block in blocks))
        for source, blocks in transfers_by_source.items()
    }
    shard_offsets = Counter()
    for entry in files:
        ends, start = block_ends[entry.shard], shard_offsets[entry.shard]
        shard_offsets[entry.shard] += entry.n_bytes
        first_block, last_block = bisect_right(ends, start), bisect_left(
            ends, start + entry.n_bytes
        )
        target_shards = [
            block.new
            for block in transfers_by_source[entry.shard][first_block : last_block + 1]
        ]
        yield entry, [
            end - start for end in ends[first_block:last_block]
        ], target_shards


def _with_row_location(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    file = metadata["file_path"].alias("file")
    row_index = metadata["row_index"].alias("row_index")
    return df.select(file, row_index, struct("*").alias("doc"))


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect the path, row count and total row bytes of each non-empty file."""
    return sorted(
        _with_row_location(df)
        .groupBy("file")
        .agg(count("*"), F.sum(row_size(col("doc.text"))))
        .collect()
    )


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = pa.array(list(map(tuple, rows)), pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), struct_type)
