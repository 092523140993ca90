"""Join a large, possibly skewed DataFrame to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clickrank.storage.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``table`` and join ``df`` to it, choosing the join strategy from the table's size."""
    return join_materialized_lookup(df, materialize(table), on, how)


def join_materialized_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized table with no map columns, broadcasting it if it fits in ``BROADCAST_BYTES``.

    Larger tables use a sort-merge join, where adaptive query execution (AQE) splits skewed partitions across tasks.
    AQE skips this if a downstream operator relies on the join's output partitioning, so a hash is added as an extra
    join key and dropped afterwards.
    """
    if _size_in_bytes(table) <= BROADCAST_BYTES:
        return df.join(broadcast(table), list(on), how)
    key_hash = xxhash64(col(on[0]).cast("string"))
    df = df.withColumn("key_hash", key_hash)
    table = table.withColumn("key_hash", key_hash)
    return df.join(table.hint("merge"), [*on, "key_hash"], how).drop("key_hash")


def _size_in_bytes(table: DataFrame) -> int:
    field_sizes = (
        _value_bytes(table[field.name], field.dataType) for field in table.schema
    )
    return table.agg(F.sum(sum(field_sizes, lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column:
    base_size = lit(_FIELD_BYTES).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            return coalesce(base_size + octet_length(value), base_size)
        case ArrayType(elementType=elem_type):
            return coalesce(
                aggregate(
                    value, base_size, lambda acc, x: acc + _value_bytes(x, elem_type)
                ),
                base_size,
            )
        case StructType():
            return sum(
                (_value_bytes(value[field.name], field.dataType) for field in kind),
                base_size,
            )
    return base_size
