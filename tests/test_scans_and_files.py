"""Verify that inputs are scanned once and that date-partitioned tables have reasonably sized files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, udf

from clickrank.analyses.lateness import order_audit
from clickrank.analyses.trends import find_peak_windows
from clickrank.jobs.ingest import ingest_behavior_files, ingest_topic
from clickrank.sources.tables import read_views
from tests.support import write_log_file, line, collect_sorted


def test_find_peak_windows_scans_events_once(spark, shop_data, capsys):
    peaks = find_peak_windows(read_views(spark, shop_data), "item_id")
    peaks.collect()
    peaks.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_order_audit_reads_each_line_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def to_epoch_seconds(line_no):
        read_count.add(1)
        return line_no % 10

    ts = timestamp_seconds(to_epoch_seconds("id")).alias("ts")
    events = spark.range(100, numPartitions=1).select(
        lit("a").alias("file_name"), col("id").alias("line_no"), ts
    )
    assert collect_sorted(order_audit(events)) == [("a", 100, 81, 9, 0)]
    assert read_count.value == 100


@pytest.mark.parametrize("file_size, busy_day_is_split", [("64m", False), ("4k", True)])
def test_ingest_coalesces_small_partitions_and_splits_large_ones(
    spark, inbox, output, file_size, busy_day_is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", file_size)
    for file_index in range(8):
        write_log_file(
            inbox,
            [
                line(file_index, -7200),
                *(line(1000 * file_index + item, item) for item in range(1000)),
            ],
        )
    assert ingest_behavior_files(session, inbox, output).count() == 8008
    quiet_day_file_count, busy_day_file_count = (
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in sorted(Path(output, "events").glob("event_date=*"))
    )
    assert quiet_day_file_count == 1 and (busy_day_file_count > 1) == busy_day_is_split
