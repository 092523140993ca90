"""Runner for a job's streaming queries, which share one output folder."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickrank.functions.epoch import DAY, SECOND, format_interval, to_millis
from clickrank.operators.parsing import LineParser, OnMalformed
from clickrank.sources.tables import file_stream
from clickrank.storage.files import FileSystemClient
from clickrank.storage.settings import require_unchanged
from clickrank.storage.versions import VERSION_COL, Version, VersionedFolder
from clickrank.storage.workspace import cached
from clickrank.streaming.tuning import adaptive_shuffles, stream_settings

logger = logging.getLogger(__name__)

# A watermark delay that spans all four-digit years: no event is late, and windows close only at the end of the input.
UNLIMITED_DELAY = 10_000 * 366 * DAY

_END_MARKER = json.dumps({"ts": 3 * (UNLIMITED_DELAY // SECOND)})


class RunUntil(StrEnum):
    """Termination condition for a streaming job run."""

    STOPPED = "stopped"
    """Keep processing input as it arrives."""
    CAUGHT_UP = "caught-up"
    """Process the available input and keep open windows in state for a later run."""
    END_OF_INPUT = "end-of-input"
    """Process the available input, then close every window. No further input is allowed."""


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job."""

    until: RunUntil = RunUntil.CAUGHT_UP
    on_malformed: OnMalformed = OnMalformed.QUARANTINE
    batch_limit: int | None = None
    """Maximum number of files or Kafka records per micro-batch."""
    release_every: timedelta | None = None
    """Close windows in groups at roughly this interval. Grouped windows share state, which suits backfills."""
    max_clock_lead: timedelta | None = None
    """Quarantine events timestamped more than this after their arrival, since one could close every window."""
    trigger_interval: timedelta = 30 * SECOND
    """Processing-time trigger interval for ``RunUntil.STOPPED``."""

    def ending_if(self, is_last: bool) -> "StreamOptions":
        """Return these options for the last of several runs, or a copy with ``RunUntil.CAUGHT_UP`` for earlier runs."""
        return self if is_last else replace(self, until=RunUntil.CAUGHT_UP)


CATCH_UP = StreamOptions()
RUN_TO_END = StreamOptions(RunUntil.END_OF_INPUT)
BACKFILL = StreamOptions(RunUntil.END_OF_INPUT, release_every=DAY)


class StreamJob:
    """Registers a job's streaming queries and runs them together.

    Query ``name`` writes to ``<folder>/<name>`` and checkpoints to ``<folder>/progress/<name>``. A job restarted on
    the same folder resumes from its checkpoints with exactly-once output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: StreamOptions = CATCH_UP
    ):
        self.spark = spark
        self.options = options
        self._folder = folder
        self._files = FileSystemClient(spark)
        self._writers: dict[str, DataStreamWriter] = {}
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._feeders: list[str] = []
        self._markers: str | None = None
        self._additive_state = False
        self._unused_options = {
            name
            for name in ("release_every", "max_clock_lead")
            if getattr(options, name)
        }

    def identity(self) -> str:
        """Return a random job ID that is stable for as long as the job's checkpoints exist."""
        folder = f"{self._folder}/progress/identity"
        if not self._files.names(folder):
            self._files.make_folder(f"{folder}/{uuid.uuid4().hex}")
        return self._files.names(folder)[0]

    def require_unchanged(self, **settings: object) -> None:
        """Raise if the existing state was built with different ``settings``, since it would be misread."""
        require_unchanged(self.spark, self._folder, **settings)

    def declare_state_additive(self) -> None:
        """Declare that state rows with the same key are summed, so they can be stored in any partition."""
        self._additive_state = True

    def release_every(self) -> timedelta | None:
        """Return ``release_every`` and mark it as supported. A job that never calls this rejects the option."""
        self._unused_options.discard("release_every")
        return self.options.release_every

    def parse(self, lines: DataFrame, parser: LineParser) -> DataFrame:
        """Parse a stream of lines into events. Malformed lines go to the ``quarantine`` table if so configured."""
        parsed = parser(lines, strict=self.options.on_malformed == OnMalformed.FAIL)
        if self.options.on_malformed == OnMalformed.QUARANTINE:
            self.append("quarantine", parsed.rejects)
        return parsed.events

    def watermarked(self, events: DataFrame, delay: timedelta) -> DataFrame:
        """Apply ``timed`` to the events and add a watermark on ``ts`` with the given ``delay``."""
        return self.timed(events).withWatermark("ts", format_interval(delay))

    def timed(self, events: DataFrame) -> DataFrame:
        """Return the rows that advance event time: ``events`` within ``max_clock_lead``, plus the end-of-input marker.

        A window closes only when event time passes it. An ``END_OF_INPUT`` run therefore adds one marker row with
        a far-future ``ts``. Its other columns are null, so it does not affect any counts.
        """
        if self.options.max_clock_lead is not None:
            self._unused_options.discard("max_clock_lead")
            exceeds_max_skew = _clock_skew_ms(events) > to_millis(
                self.options.max_clock_lead
            )
            self.append("fast_clocks", events.filter(exceeds_max_skew))
            events = events.filter(~exceeds_max_skew)
        self._markers = f"{self._folder}/progress/end-of-input"
        self._files.make_folder(self._markers)
        # Read the marker from a file. If built from literals, it would be optimized away in an otherwise empty batch.
        return events.union(
            self.spark.readStream.schema(events.schema).json(self._markers)
        )

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream's rows to a Parquet table."""
        path = f"{self._folder}/{name}"
        self._writers[name] = (
            stream_df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        self._readers[name] = (
            lambda: self.spark.read.schema(stream_df.schema)
            .parquet(path)
            .select(*stream_df.columns)
        )

    def append_finished(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        announce: Callable[[DataFrame], None] | None = None,
        rereads: bool = False,
    ) -> None:
        """Append ``transform(batch_df)`` for each micro-batch, for batch-only operations such as ranking.

        ``announce`` is called at most once with each batch's new rows, after they are committed. Set ``rereads`` if
        ``transform`` scans its batch more than once, so that the batch is read from the state store once and cached.
        """
        schema = transform(stream_df).schema

        def write_batch(batch_df: DataFrame, staged: Version) -> None:
            with adaptive_shuffles(self.spark, batch_df), ExitStack() as stack:
                if rereads:
                    stack.enter_context(cached(batch_df)).count()
                transform(batch_df).write.parquet(staged.path)

        def on_commit(batch_id: int) -> None:
            if announce:
                announce(self.store(name).appended(schema, only=[batch_id]))

        self.commit_batches(name, stream_df, write_batch, on_commit=on_commit)
        self._readers[name] = (
            lambda: self.store(name).appended(schema).drop(VERSION_COL)
        )

    def commit_batches(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, Version], None],
        output_mode: str = "append",
        on_commit: Callable[[int], None] | None = None,
    ) -> None:
        """Write each micro-batch with ``write_batch`` and commit it to ``store(name)``, versioned by batch ID.

        Commits are idempotent: if the job fails between a commit and its checkpoint, the replayed batch writes nothing.
        """
        store = self.store(name)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.has(batch_id):
                # Stateful operators commit their state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.commit(batch_id) as staged:
                write_batch(batch_df, staged)
            if on_commit:
                on_commit(batch_id)

        self._writers[name] = stream_df.writeStream.outputMode(
            output_mode
        ).foreachBatch(commit_batch)

    def follow(self, name: str, table: str, schema: StructType) -> DataFrame:
        """Stream the rows that upstream query ``name`` commits to ``table``. Bounded runs finish that query first."""
        self._feeders.append(name)
        return (
            file_stream(self.spark, None)
            .schema(schema)
            .parquet(self.store(name).pattern(table))
        )

    def store(self, name: str) -> VersionedFolder:
        """Return the job's versioned output folder for ``name``."""
        return VersionedFolder(self.spark, f"{self._folder}/{name}")

    def table(self, name: str) -> DataFrame:
        """Read all rows appended to ``name`` by this run and earlier runs."""
        return self._readers[name]()

    def run(self) -> "StreamJob":
        """Run all queries until the ``options.until`` condition is met. If one fails, the others are stopped."""
        downstream_names = [name for name in self._writers if name not in self._feeders]
        if self.options.until == RunUntil.STOPPED:
            with self.running() as queries:
                while not any(query.awaitTermination(1) for query in queries):
                    pass
            if self._feeders:
                self._catch_up(downstream_names)
            return self

        ends = self.options.until == RunUntil.END_OF_INPUT
        self._check_can_run(ends)
        if self._markers and ends:
            if self.options.batch_limit:
                # Drain the backlog, or the marker would be read before input that exceeds the first micro-batch.
                self._catch_up(self._feeders, downstream_names)
            # Write a new marker per run, in case an earlier run read its marker but failed before closing the windows.
            self._files.write_text(f"{self._markers}/{uuid.uuid4().hex}", _END_MARKER)
        self._catch_up(self._feeders, downstream_names)
        return self

    @contextmanager
    def running(self) -> Iterator[list[StreamingQuery]]:
        """Run all queries for the duration of a ``with`` block."""
        self._check_can_run(ends=False)
        with self._started(list(self._writers), long_running=True) as queries:
            yield queries

    def _check_can_run(self, ends: bool) -> None:
        if self._unused_options:
            raise ValueError(
                f"this job does not support {' or '.join(sorted(self._unused_options))}"
            )
        if not ends and self._has_ended():
            raise ValueError(
                f"the input of the job in {self._folder} has ended and all its windows are closed"
            )

    def _has_ended(self) -> bool:
        return self._markers is not None and bool(self._files.names(self._markers))

    def _catch_up(self, *stages: Sequence[str]) -> None:
        for query_names in filter(None, stages):
            with self._started(query_names, long_running=False) as queries:
                for query in queries:
                    query.awaitTermination()
                    self._warn_of_late_rows(query)

    @contextmanager
    def _started(
        self, query_names: Sequence[str], long_running: bool
    ) -> Iterator[list[StreamingQuery]]:
        interval = format_interval(self.options.trigger_interval)
        trigger = (
            {"processingTime": interval} if long_running else {"availableNow": True}
        )
        with ExitStack() as stack:
            queries = []
            with stream_settings(self.spark, long_running, self._additive_state):
                for name in query_names:
                    writer = self._writers[name].trigger(**trigger)
                    queries.append(
                        writer.option(
                            "checkpointLocation", f"{self._folder}/progress/{name}"
                        ).start()
                    )
                    stack.callback(queries[-1].stop)
            yield queries

    def _warn_of_late_rows(self, query: StreamingQuery) -> None:
        dropped = sum(
            op.numRowsDroppedByWatermark
            for progress in query.recentProgress
            for op in progress.stateOperators
        )
        if dropped:
            logger.warning(
                "%s: %d updates came after their window had closed and were dropped",
                self._folder,
                dropped,
            )


def _clock_skew_ms(events: DataFrame) -> Column:
    """Return how far ``ts`` is ahead of the first available of collector time, broker time and processing time."""
    arrival_cols = [
        col(name) for name in ("arrived_at", "appended_at") if name in events.columns
    ]
    return unix_millis("ts") - unix_millis(coalesce(*arrival_cols, current_timestamp()))
