"""Packing of many events into each state row to reduce state store overhead.

The state store reads, writes and evicts each row separately, which costs far more than counting an event.
Events in the same windows become late and are evicted at the same time, so they can share a state row: a *bundle*
of their distinct values, each with its count. Bundle size is bounded regardless of key cardinality.
"""

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

# Pickle this module by value, so executors need PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_COL = "bundle"

_ROWS_PER_BUNDLE = 2048
# Approximate amount of input that a task buffers at a time.
_CHUNK_BYTES = 32 * 1024 * 1024


def bundle_events(events: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Group rows by ``shared``. Return those columns, ``ts`` and a ``bundle`` that packs the remaining columns.

    Rows in a group must fall in the same windows, since the group's latest ``ts`` represents all of them. ``events``
    must not have been shuffled: a retried task needs a deterministic row order to produce the same bundles.
    """
    shared = list(shared)
    value_cols = events.drop("ts", *shared).columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            yield _pack_bundles(chunk, shared, value_cols)

    schema = (
        StructType(list(events.select(*shared).schema))
        .add("time_us", "long")
        .add(BUNDLE_COL, "binary")
    )
    packed_df = events.select(
        *shared, *value_cols, unix_micros("ts").alias("time_us")
    ).mapInArrow(pack, schema)
    return packed_df.select(
        *shared,
        # Preserve the metadata that marks this as the watermark column.
        timestamp_micros("time_us").alias("ts", metadata=events.schema["ts"].metadata),
        col(BUNDLE_COL).alias(
            BUNDLE_COL, metadata={"values": events.select(*value_cols).schema.json()}
        ),
    )


def unbundle_events(bundles: DataFrame) -> DataFrame:
    """Expand each ``bundle`` into its distinct rows and their ``cnt``, passing through the other columns."""
    passthrough_schema = bundles.drop(BUNDLE_COL).schema
    value_schema = StructType.fromJson(
        json.loads(bundles.schema[BUNDLE_COL].metadata["values"])
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(
            unpacked for batch in batches for unpacked in _unpack_bundles(batch)
        ):
            yield from chunk.combine_chunks().to_batches()

    return bundles.mapInArrow(
        unpack, StructType([*passthrough_schema, *value_schema]).add("cnt", "long")
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_bundles(
    chunk: pa.Table, shared: list[str], value_cols: list[str]
) -> pa.RecordBatch:
    def aggregate_by(table: pa.Table, keys: list[str]) -> pa.Table:
        aggregated = table.group_by(keys, use_threads=False).aggregate(
            [("time_us", "max"), ([], "count_all")]
        )
        renamed = aggregated.rename_columns(
            {"time_us_max": "time_us", "count_all": "cnt"}
        )
        return renamed.sort_by([(key, "ascending") for key in keys])

    distinct_rows = aggregate_by(chunk, shared + value_cols)
    groups = aggregate_by(distinct_rows, shared)
    payload = distinct_rows.select([*value_cols, "cnt"])
    group_indices, bundles, end = [], [], 0
    for group_index, row_cnt in enumerate(groups["cnt"].to_pylist()):
        end += row_cnt
        for start in range(end - row_cnt, end, _ROWS_PER_BUNDLE):
            group_indices.append(group_index)
            bundles.append(
                _serialize(payload.slice(start, min(_ROWS_PER_BUNDLE, end - start)))
            )
    bundle_keys = groups.drop_columns("cnt").take(pa.array(group_indices, pa.int64()))
    columns = [
        *(column.combine_chunks() for column in bundle_keys.columns),
        pa.array(bundles, pa.binary()),
    ]
    return pa.record_batch(columns, names=[*bundle_keys.column_names, BUNDLE_COL])


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack_bundles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    passthrough = batch.drop_columns(BUNDLE_COL)
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for row_index, bundle in enumerate(batch[BUNDLE_COL]):
        for rows in pa.ipc.open_stream(bundle.as_py(), options=options):
            repeated = [
                pa.repeat(column[row_index], len(rows))
                for column in passthrough.columns
            ]
            yield pa.record_batch(
                [*repeated, *rows.columns],
                names=[*passthrough.column_names, *rows.column_names],
            )
