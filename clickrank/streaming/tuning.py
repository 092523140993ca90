"""Spark configuration for streaming jobs. Session values take precedence over all but the required setting."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickrank.storage.workspace import is_local_mode

# Windows closed by the final input are emitted in a no-data micro-batch.
_REQUIRED_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

_BASE_CONF = {
    # State grows with key cardinality, so keep it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the number of state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle, so a hot IP address does not send all its rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Frequent small batches each change little state, so upload only the changelog.
_LONG_RUNNING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# A backlog creates and evicts far more state than it retains. Compact so the next run loads only the live state.
_BOUNDED_RUN_CONF = {"spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true"}
# Avoid reshuffling rows already partitioned by a subset of the state key. This setting is internal to Spark, since a
# later run with a different plan may create a duplicate state row for a key. It is safe only if such rows are summed.
_ADDITIVE_STATE_CONF = {
    "spark.sql.streaming.statefulOperator.useStrictDistribution": "false"
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Keep partitions small: shuffled counts take only a few bytes each, but fan out into more rows before the sort.
_FOREACH_BATCH_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS_PER_TASK = 32

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def stream_settings(
    spark: SparkSession, long_running: bool, additive_state: bool = False
) -> Iterator[None]:
    """Apply the streaming configuration within the block. A query copies the session's configuration when it starts."""
    defaults = _BASE_CONF | (_LONG_RUNNING_CONF if long_running else _BOUNDED_RUN_CONF)
    if additive_state:
        defaults |= _ADDITIVE_STATE_CONF
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and AQE cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, _override_conf(spark, defaults, _REQUIRED_CONF):
        yield


def adaptive_shuffles(
    spark: SparkSession, batch_df: DataFrame
) -> AbstractContextManager[None]:
    """Enable AQE within the block for shuffles downstream of a micro-batch, if it is enabled on ``spark``.

    Spark disables AQE in a stateful stream's cloned session. Every downstream shuffle would then run all its
    partitions, even for an empty batch, and fetch a block per mapper-reducer pair. The batch is already planned, so its
    state partitioning is unaffected. The caller must consume the whole batch, or that state is not committed.
    """
    return _override_conf(
        batch_df.sparkSession,
        _FOREACH_BATCH_CONF,
        {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)},
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Use one concurrent file writer per table partition within the block. Tasks sort only beyond the writer limit.

    A file sink reads this setting from the original session on each micro-batch, so the block must span the whole run.
    """
    with _QUERY_START_LOCK:
        original_value = spark.conf.get(_MAX_FILE_WRITERS_KEY, None)
        if original_value is None:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, str(_MAX_FILE_WRITERS_PER_TASK))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_MAX_FILE_WRITERS_KEY)


@contextmanager
def _override_conf(
    spark: SparkSession, defaults: dict[str, str], required: dict[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in defaults | required}
    overrides = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    } | required
    _set_conf(spark, overrides)
    try:
        yield
    finally:
        _set_conf(spark, {key: original_conf[key] for key in overrides})


def _set_conf(spark: SparkSession, conf: dict[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
