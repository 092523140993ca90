"""Ingestion uses one concurrent writer per date partition instead of sorting, and restores the session config."""

import pytest

from clickrank.jobs.ingest import ingest_behavior_files
from clickrank.streaming.job import StreamJob
from tests.support import ts_at, write_log_file, line, collect_sorted

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("own, in_use", [(None, "32"), ("2", "2")])
def test_partitions_rows_by_date_when_dates_exceed_max_writers(
    spark, inbox, output, monkeypatch, own, in_use
):
    session = spark.newSession()
    original_run = StreamJob.run
    observed_limits = []
    if own:
        session.conf.set(MAX_FILE_WRITERS_KEY, own)

    def spy_run(job):
        original_run(job)
        observed_limits.append(session.conf.get(MAX_FILE_WRITERS_KEY))
        return job

    monkeypatch.setattr(StreamJob, "run", spy_run)
    views = [(item, item % 40 * 86_400) for item in range(120)]
    write_log_file(inbox, [line(*view) for view in views])
    events_df = ingest_behavior_files(session, inbox, output)
    assert collect_sorted(events_df, "item_id", "event_date") == [
        (item, ts_at(seconds).date()) for item, seconds in views
    ]
    assert (
        observed_limits == [in_use]
        and session.conf.get(MAX_FILE_WRITERS_KEY, None) == own
    )
