"""Table definitions for a data folder. Each table is a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickrank.operators.hits import ITEM_VIEWS, PAGE_REQUESTS
from clickrank.storage.files import FileSystemClient


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema."""

    name: str
    schema: str

    def path(self, data_folder: str) -> str:
        return f"{data_folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_folder))

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files at or under ``path`` with this schema, at most ``max_files`` per micro-batch."""
        if FileSystemClient(spark).is_file(path):
            # The file stream source only accepts folders and globs, so use a glob that matches just this file.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return file_stream(spark, max_files).schema(self.schema).parquet(path)


def file_stream(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader that picks up every new file under a folder, even one with an old modification time.

    This requires tracking every file seen. If files never arrive older than a known age, such as ``7d``, set
    ``spark.clickrank.maxFileAge`` to that age for long-running jobs so that older entries are evicted.
    """
    max_age = spark.conf.get("spark.clickrank.maxFileAge", "36500d")
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=max_age)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


_NUMBERED_LINES = "file_name STRING, line_no BIGINT, line STRING"

BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts TIMESTAMP, arrived_at TIMESTAMP",
)
MARKET_EVENTS = Table("market_events", BEHAVIOR_EVENTS.schema)
ACCOUNT_BANS = Table(
    "account_bans", "ban_id BIGINT, user_id BIGINT, banned_at TIMESTAMP"
)
ACCESS_EVENTS = Table(
    "access_events",
    "ip STRING, user_id STRING, ts TIMESTAMP, http_method STRING, url STRING, arrived_at TIMESTAMP",
)
BEHAVIOR_LINES = Table("behavior_lines", _NUMBERED_LINES)
ACCESS_LINES = Table("access_lines", _NUMBERED_LINES)
TOPIC_RECORDS = Table(
    "behavior_topic",
    "topic STRING, partition_id BIGINT, record_offset BIGINT, appended_at TIMESTAMP, "
    "record_key BINARY, record_value BINARY",
)
OFFSET_COMMITS = Table(
    "offset_commits",
    "commit_id BIGINT, group_name STRING, topic STRING, partition_id BIGINT, next_offset BIGINT, "
    "committed_at TIMESTAMP",
)


def read_views(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the stored behavior events, filtered to item views."""
    return ITEM_VIEWS.of(BEHAVIOR_EVENTS.read(spark, data_folder))


def read_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the stored access events, filtered to page requests."""
    return PAGE_REQUESTS.of(ACCESS_EVENTS.read(spark, data_folder))
