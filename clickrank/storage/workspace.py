"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickrank.storage.files import FileSystemClient

_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch", default=None)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clickrank-", ignore_cleanup_errors=True)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_get_local_temp_folder().name).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for data that backs a returned DataFrame."""
    return f"{_SCRATCH_FOLDER.get() or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a subfolder of the shared folder that is deleted when the ``with`` block exits."""
    return FileSystemClient(spark).temporary_folder(get_shared_folder(spark), label)


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[None]:
    """Place all scratch paths created in the block under one temporary folder, which is deleted on exit."""
    with temporary_folder(spark, label) as folder:
        token = _SCRATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCRATCH_FOLDER.reset(token)


def materialize(
    frame: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to Parquet, by default at a new scratch path, and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def stores_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize an operator's result and delete its intermediate tables. Its first argument must be a DataFrame."""

    @functools.wraps(operator)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(frame.sparkSession, "table")
        with scratch_space(frame.sparkSession, "scratch"):
            return materialize(operator(frame, *args, **kwargs), path)

    return wrapper
