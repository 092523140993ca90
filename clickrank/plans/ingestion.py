"""Queries that ingest archived log lines and topic records into typed tables and audit their delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis

from clickrank.analyses import deliveries, lateness
from clickrank.jobs import ingest, rejects, strict_load
from clickrank.operators.parsing import (
    LineParser,
    parse_access_lines,
    parse_behavior_lines,
)
from clickrank.plans import sql_parts as sql
from clickrank.sources.replay import as_log_files
from clickrank.sources.tables import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    OFFSET_COMMITS,
    TOPIC_RECORDS,
    Table,
)
from clickrank.sources.topics import RECORD_IDENTITY, stored_topic
from clickrank.storage.workspace import new_scratch_path


def _ts_ms() -> Column:
    return unix_millis("ts").alias("ts_ms")


def ingest_behavior_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load behavior log files into a typed table partitioned by date, quarantining malformed lines."""
    with as_log_files(BEHAVIOR_LINES.read(spark, data_folder)) as logs:
        events = ingest.ingest_behavior_files(
            spark, logs, new_scratch_path(spark, "behavior-table")
        )
    return events.select(
        "user_id", "item_id", "category_id", "behavior", _ts_ms(), "event_date"
    )


INGEST_BEHAVIOR_LOG_SQL = f"""
SELECT user_id, item_id, category_id, behavior, ts_ms, {sql.date_of("ts_ms")} AS event_date FROM {sql.VALID_BEHAVIOR_LINES}
"""


def ingest_access_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load access log files into a typed table partitioned by date, quarantining malformed lines."""
    with as_log_files(ACCESS_LINES.read(spark, data_folder)) as logs:
        requests = ingest.ingest_access_files(
            spark, logs, new_scratch_path(spark, "access-table")
        )
    return requests.select(
        "ip", "user_id", _ts_ms(), "http_method", "url", "event_date"
    )


INGEST_ACCESS_LOG_SQL = f"""
SELECT ip, user_id, ts_ms, http_method, url, {sql.date_of("ts_ms")} AS event_date FROM {sql.VALID_ACCESS_LINES}
"""


def ingest_behavior_topic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest each topic record into a typed table exactly once."""
    events = ingest.ingest_topic(
        spark, stored_topic(data_folder), new_scratch_path(spark, "topic-table")
    )
    return events.select(
        *RECORD_IDENTITY, "user_id", "item_id", "category_id", "behavior", _ts_ms()
    )


INGEST_BEHAVIOR_TOPIC_SQL = f"""
SELECT partition_id, record_offset, user_id, item_id, category_id, behavior, ts_ms FROM {sql.VALID_TOPIC_LINES}
"""


def behavior_log_rejects(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return malformed behavior log lines with their location and rejection reason, so the producer can be fixed."""
    lines = BEHAVIOR_LINES.read(spark, data_folder)
    return rejects.quarantine_lines(
        lines, new_scratch_path(spark, "behavior-rejects"), parse_behavior_lines
    )


BEHAVIOR_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM {sql.PARSED_BEHAVIOR_LINES} WHERE reason IS NOT NULL
"""


def access_log_rejects(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return malformed access log lines with their location and rejection reason, so the server can be fixed."""
    lines = ACCESS_LINES.read(spark, data_folder)
    return rejects.quarantine_lines(
        lines, new_scratch_path(spark, "access-rejects"), parse_access_lines
    )


ACCESS_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM {sql.PARSED_ACCESS_LINES} WHERE reason IS NOT NULL
"""


def strict_file_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load behavior and access logs, rejecting any file with a malformed line, and return each file's load status."""
    output_path = new_scratch_path(spark, "strict-load")

    def load_logs(log_kind: str, table: Table, parser: LineParser) -> DataFrame:
        manifest = strict_load.load_files_strictly(
            table.read(spark, data_folder), f"{output_path}/{log_kind}", parser
        )
        return manifest.select(lit(log_kind).alias("log_kind"), "*")

    behavior_manifest = load_logs("behavior", BEHAVIOR_LINES, parse_behavior_lines)
    return behavior_manifest.unionByName(
        load_logs("access", ACCESS_LINES, parse_access_lines)
    )


STRICT_FILE_LOAD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{log_kind}' AS log_kind, file_name, count(*) AS line_cnt, count(reason) AS bad_cnt,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no, bad_cnt = 0 AS accepted,
           CASE WHEN accepted THEN line_cnt ELSE 0 END AS loaded_cnt
    FROM {parsed_lines} GROUP BY file_name"""
    for log_kind, parsed_lines in [
        ("behavior", sql.PARSED_BEHAVIOR_LINES),
        ("access", sql.PARSED_ACCESS_LINES),
    ]
)


def behavior_log_order_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report out-of-order event statistics for each behavior log file."""
    return lateness.order_audit(
        parse_behavior_lines(BEHAVIOR_LINES.read(spark, data_folder)).events
    )


BEHAVIOR_LOG_ORDER_AUDIT_SQL = f"""
SELECT file_name, count(*) AS event_cnt, count(*) FILTER (ts_ms < clock_ms) AS out_of_order_cnt,
       greatest(max(clock_ms - ts_ms) // 1000, 0) AS max_lag_s,
       count(*) FILTER (ts_ms < {sql.floor_to("clock_ms", sql.FIVE_MINUTES_MS)}) AS missed_window_cnt
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY file_name ORDER BY line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
      FROM {sql.VALID_BEHAVIOR_LINES})
GROUP BY file_name
"""


def topic_delivery_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report redeliveries, offset gaps, null values and consumer backlog for each topic partition."""
    return deliveries.delivery_audit(
        TOPIC_RECORDS.read(spark, data_folder), OFFSET_COMMITS.read(spark, data_folder)
    )


_CONSUMER_COMMITS = "(SELECT * FROM offset_commits WHERE group_name = 'consumer')"
TOPIC_DELIVERY_AUDIT_SQL = f"""
SELECT topic, partition_id, CAST(sum(copies) AS BIGINT) AS delivery_cnt, count(*) AS record_cnt,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (record_offset - 1 > previous_offset) AS gap_cnt, count(*) FILTER (is_null) AS null_value_cnt,
       CAST(sum(CAST(record_offset >= next_offset AS INTEGER)) AS BIGINT) AS backlog_cnt
FROM (SELECT topic, partition_id, record_offset, count(*) AS copies, bool_or(record_value IS NULL) AS is_null,
             lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS previous_offset
      FROM behavior_topic GROUP BY topic, partition_id, record_offset)
LEFT JOIN {sql.rank_rows(_CONSUMER_COMMITS, "commit_id DESC", "topic, partition_id", n=1)} USING (topic, partition_id)
GROUP BY topic, partition_id
"""
