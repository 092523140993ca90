"""SparkSession builders for the CLI and local mode.

The library accepts any session and depends on neither its time zone nor its ANSI setting.
"""

from pyspark.sql import SparkSession

_LOCAL_MODE_CONF = {
    # Post-shuffle stages explode rows into windows, so even small partitions benefit from running in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Likewise, parsing is expensive enough that even small log files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Without Hadoop's native library, the default manager spawns a process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # These three settings let successive queries and micro-batches reuse generated, JIT-compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder that takes its master and resource settings from ``spark-submit``."""
    return SparkSession.builder.appName("clickrank").config("spark.ui.enabled", "false")


def local_session_builder(cores: int) -> SparkSession.Builder:
    """Return a builder for a local-mode session with ``cores`` threads."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config(map=_LOCAL_MODE_CONF)
    )
