"""Range partitioning with sampled boundaries, exposed as a column expression.

Spark's built-in range partitioner resamples its boundaries for every job and does not expose a row's range. Fixed
boundaries make the range a deterministic function of the row, consistent across windows, aggregates and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 500_000
# Boundaries are sent to every task, so cap the range count derived from the input. Past the cap, ranges grow and spill.
_MAX_RANGES_FOR_INPUT = 50_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Ranges:
    """``count`` key ranges, delimited by the ascending boundaries in ``splitters``."""

    count: int
    splitters: Column

    @classmethod
    def sampled(cls, df: DataFrame, key: Column) -> "Ranges":
        """Sample ``df`` to build ranges with roughly equal row counts. ``key`` is evaluated only for sampled rows.

        The range count is the larger of the input and shuffle partition counts, so a larger input gets more ranges
        rather than larger ones.
        """
        partition_numbers = df.select((spark_partition_id() + 1).alias("number"))
        n_rows, n_partitions = partition_numbers.agg(
            F.count("*"), F.max("number")
        ).first()
        n_ranges = max(
            min(n_partitions or 0, _MAX_RANGES_FOR_INPUT),
            shuffle_partitions(df.sparkSession),
            2,
        )
        sample_size = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        sample = (
            df.sample(sample_size / max(n_rows, sample_size), seed=0)
            .select(key.alias("key"))
            .limit(2 * sample_size)
        )
        quantiles = transform(
            sequence(lit(1), lit(n_ranges - 1)),
            lambda index: get("keys", (index / n_ranges * size("keys")).cast("int")),
        )
        sorted_sample = sample.agg(
            sort_array(collect_list("key")).alias("keys")
        ).withColumn("splitters", quantiles)
        # Also selecting the size stops the optimizer from inlining the sort into the loop over the splitters.
        splitters, _ = sorted_sample.select(to_json("splitters"), size("keys")).first()
        return cls(
            n_ranges,
            from_json(lit(splitters), ArrayType(sample.schema["key"].dataType)),
        )

    def of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""
        steps = lit(
            [1 << power for power in reversed(range((self.count - 1).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                key >= get(self.splitters, index + step - 1), index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)
