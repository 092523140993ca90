"""Choose shuffle partition counts based on the downstream workload.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's configured partition
count. This overloads tasks that explode their rows and then sort or aggregate them.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000

_MAX_PARTITIONS = 100_000


def estimate_partition_count(spark: SparkSession, row_cnt: int) -> int:
    """Estimate the partitions needed to use every core and hold ``row_cnt`` rows at up to ``ROWS_PER_TASK`` each."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(row_cnt / ROWS_PER_TASK), _MAX_PARTITIONS),
    )
