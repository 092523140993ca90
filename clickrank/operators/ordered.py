"""Window functions over groups that are too large for one task.

Each operator splits a group into ordered chunks and processes them in parallel. State is propagated across chunk
boundaries through a summary table with one row per chunk.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
)

_MAX_RANGE_BUCKETS = 2048


def with_range_bucket(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Add a ``bucket`` column that is non-decreasing in the numeric ``column``.

    Bucket boundaries are evenly spaced quantiles of ``like``, with about one bucket per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(max(num_partitions, 2), _MAX_RANGE_BUCKETS)
    fractions = [i / num_buckets for i in range(1, num_buckets)]
    bounds = like.agg(
        percentile_approx(col(column).cast("double"), fractions, 4 * num_buckets)
    ).first()[0] or [0.0]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="bucket").transform(
        df
    )
    return bucketed.withColumn("bucket", coalesce(col("bucket").cast("int"), lit(0)))


def with_row_number(
    df: DataFrame, per: Sequence[str], chunk: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_num``: the 1-based row number within each group, ascending by ``chunk`` and then ``order``."""
    chunk_keys = [*per, *chunk]
    preceding_chunks = (
        Window.partitionBy(*per)
        .orderBy(*chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*chunk_keys)
        .agg(count("*").alias("chunk_size"))
        .select(
            *chunk_keys,
            coalesce(F.sum("chunk_size").over(preceding_chunks), lit(0)).alias(
                "rows_before"
            ),
        )
    )
    chunk_row_num = row_number().over(Window.partitionBy(*chunk_keys).orderBy(*order))
    return (
        df.withColumn("row_num", chunk_row_num)
        .join(offsets.hint("merge"), chunk_keys)
        .withColumn("row_num", col("rows_before") + col("row_num"))
        .drop("rows_before")
    )


def with_preceding_max(
    df: DataFrame,
    per: Sequence[str],
    order: str,
    chunk: Column,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name``: the maximum ``value_col`` over the group's rows with a strictly smaller integer ``order``.

    The result is null if there are no such rows. ``chunk`` must be a non-decreasing function of ``order``.
    """
    chunk_keys = [*per, "chunk"]
    chunked = df.withColumn("chunk", chunk)
    preceding_chunks = (
        Window.partitionBy(*per)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_chunk_max = (
        chunked.groupBy(*chunk_keys)
        .agg(F.max(value_col).alias(value_col))
        .select(*chunk_keys, F.max(value_col).over(preceding_chunks).alias("carried"))
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked.withColumn(name, F.max(value_col).over(preceding_rows))
        .join(preceding_chunk_max, chunk_keys)
        .withColumn(name, greatest(name, "carried"))
        .drop("chunk", "carried")
    )


def pair_consecutive_values(
    df: DataFrame, per: Sequence[str], order: Sequence[str], chunk: Column
) -> DataFrame:
    """Return the group keys and ``earlier`` and ``later`` structs for each consecutive pair of distinct ``order`` values.

    ``chunk`` must be a non-decreasing function of the first ``order`` column.
    """
    chunk_window = Window.partitionBy(*per, "chunk").orderBy(*order)
    current = struct(*order)
    lagged = (
        df.select(*per, *order)
        .distinct()
        .withColumn("chunk", chunk)
        .select(
            *per,
            lag(current).over(chunk_window).alias("earlier"),
            current.alias("later"),
            lead(lit(False), default=True).over(chunk_window).alias("ends_chunk"),
        )
    )
    is_chunk_start = col("earlier").isNull()
    within_chunk_pairs = lagged.filter(~is_chunk_start).select(*per, "earlier", "later")
    cross_chunk_pairs = (
        lagged.filter(is_chunk_start | col("ends_chunk"))
        .withColumn(
            "border", lag("later").over(Window.partitionBy(*per).orderBy("later"))
        )
        .filter(is_chunk_start & col("border").isNotNull())
        .select(*per, col("border").alias("earlier"), "later")
    )
    return within_chunk_pairs.unionByName(cross_chunk_pairs)


def count_in_range(
    condition: Column, window: WindowSpec, start: int, stop: int
) -> Column:
    """Count the rows matching ``condition`` in the range ``[start, stop)``, relative to the current row.

    Uses the difference of two running counts, because a sliding frame would be re-aggregated for every row.
    """
    before_start, before_stop = (
        window.rangeBetween(Window.unboundedPreceding, bound - 1)
        for bound in (start, stop)
    )
    return count_if(condition).over(before_stop) - count_if(condition).over(
        before_start
    )
