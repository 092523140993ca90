"""Test data builders and pure Python reference implementations."""

import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clickrank import RunUntil, StreamOptions

START = datetime(2017, 11, 26, 1, tzinfo=UTC)
START_S = int(START.timestamp())

_TIMESTAMP = pa.timestamp("us", tz="UTC")
_LONG, _TEXT = pa.int64(), pa.string()
_LINES_SCHEMA = pa.schema({"file_name": _TEXT, "line_no": _LONG, "line": _TEXT})
SCHEMAS = {
    "behavior_events": pa.schema(
        {
            "user_id": _LONG,
            "item_id": _LONG,
            "category_id": pa.int32(),
            "behavior": _TEXT,
            "ts": _TIMESTAMP,
            "arrived_at": _TIMESTAMP,
        }
    ),
    "access_events": pa.schema(
        {
            "ip": _TEXT,
            "user_id": _TEXT,
            "ts": _TIMESTAMP,
            "http_method": _TEXT,
            "url": _TEXT,
            "arrived_at": _TIMESTAMP,
        }
    ),
    "behavior_lines": _LINES_SCHEMA,
    "access_lines": _LINES_SCHEMA,
    "behavior_topic": pa.schema(
        {
            "topic": _TEXT,
            "partition_id": _LONG,
            "record_offset": _LONG,
            "appended_at": _TIMESTAMP,
            "record_key": pa.binary(),
            "record_value": pa.binary(),
        }
    ),
    "offset_commits": pa.schema(
        {
            "commit_id": _LONG,
            "group_name": _TEXT,
            "topic": _TEXT,
            "partition_id": _LONG,
            "next_offset": _LONG,
            "committed_at": _TIMESTAMP,
        }
    ),
    "events": pa.schema(
        {
            "ts": pa.timestamp("us"),
            "user_id": _LONG,
            "event_type": _TEXT,
            "props": _TEXT,
        }
    ),
    "account_bans": pa.schema(
        {"ban_id": _LONG, "user_id": _LONG, "banned_at": _TIMESTAMP}
    ),
}
SCHEMAS["market_events"] = SCHEMAS["behavior_events"]

# Sample log covering repeat views, both sides of a window boundary, a tie for fifth place and non-view behaviors.
SAMPLE = [
    (101, 0, "pv"),
    (101, 10, "pv"),
    (101, 20, "pv"),
    (102, 30, "pv"),
    (102, 40, "pv"),
    (106, 50, "pv"),
    (105, 60, "pv"),
    (104, 70, "pv"),
    (106, 80, "buy"),
    (106, 90, "PV"),
    (103, 299, "pv"),
    (106, 300, "pv"),
    (107, 600, "cart"),
]
SAMPLE_VIEWS = [
    (item, seconds) for item, seconds, behavior in SAMPLE if behavior == "pv"
]


def ts_at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def epoch_ms_at(seconds):
    return (START_S + seconds) * 1000


def make_event(item, seconds, behavior="pv", user=1, category=7, arrived=None):
    return (
        user,
        item,
        category,
        behavior,
        ts_at(seconds),
        ts_at((seconds or 0) if arrived is None else arrived),
    )


def make_request(url, seconds, method="GET", ip="192.0.2.1", user="-", arrived=None):
    return (
        ip,
        user,
        ts_at(seconds),
        method,
        url,
        ts_at((seconds or 0) if arrived is None else arrived),
    )


def line(item, seconds, behavior="pv", user=1):
    return f"{user},{item},7,{behavior},{START_S + seconds}"


def make_topic_record(offset, value, partition=0, topic="hotitems", appended=0):
    return (
        topic,
        partition,
        offset,
        ts_at(appended),
        None,
        value.encode() if isinstance(value, str) else value,
    )


def make_arrow_table(table, rows):
    schema = SCHEMAS[table]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_parquet_file(directory, table, rows):
    """Write the rows to a new Parquet file in ``directory``."""
    pq.write_table(make_arrow_table(table, rows), _next_file_path(directory, "parquet"))


def write_log_file(directory, lines):
    """Write the lines to a new log file in ``directory``."""
    _next_file_path(directory, "log").write_text(
        "".join(f"{text}\n" for text in lines), encoding="utf-8"
    )


def _next_file_path(directory, suffix):
    return Path(directory) / f"{len(list(Path(directory).iterdir())):03}.{suffix}"


def delete_last_commit(output, query_name):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output) / "progress" / query_name / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def running(spark, job):
    """Run a streaming job in a background thread, yield its future and stop all active queries on exit."""
    with ThreadPoolExecutor(1) as pool:
        try:
            yield pool.submit(
                job,
                options=StreamOptions(
                    RunUntil.STOPPED, trigger_interval=timedelta(seconds=0.2)
                ),
            )
        finally:
            for query in spark.streams.active:
                query.stop()


def wait_for_path(path, job):
    """Wait until a running job has written ``path``."""
    deadline = time.monotonic() + 120
    while not path.exists():
        assert not job.done(), job.exception()
        assert time.monotonic() < deadline
        time.sleep(0.2)


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def window_ends(time_ms, size=3600, slide=300):
    size, slide = size * 1000, slide * 1000
    return [
        start + size
        for start in range(time_ms // slide * slide, time_ms - size, -slide)
    ]


def expected_counts(hits, size=3600, slide=300):
    """Return sorted (key, window end, count) tuples for the given (key, seconds) pairs."""
    counts = Counter(
        (key, end)
        for key, seconds in hits
        for end in window_ends(epoch_ms_at(seconds), size, slide)
    )
    return sorted((key, end, count) for (key, end), count in counts.items())


def expected_leaderboard(hits, n=5, size=3600, slide=300):
    """Rank (key, seconds) pairs and return each window's top ``n`` as sorted (window end, key, count, rank) tuples."""
    windows = defaultdict(list)
    for key, end, count in expected_counts(hits, size, slide):
        windows[end].append((-count, key))
    return sorted(
        (end, key, -neg_count, rank)
        for end, entries in windows.items()
        for rank, (neg_count, key) in enumerate(sorted(entries)[:n], start=1)
    )
