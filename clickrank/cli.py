"""Command-line interface with one subcommand per job. Flags and defaults are derived from each job's signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.epoch import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from clickrank.jobs import (
    backfill,
    corrections,
    history,
    incremental,
    ingest,
    late_events,
    leaderboards,
    live,
    monitors,
    publishing,
    reach,
    rejects,
    scoring,
    strict_load,
    takeover,
)
from clickrank.operators.parsing import (
    OnMalformed,
    parse_access_lines,
    parse_behavior_lines,
)
from clickrank.operators.windows import DEFAULT_WINDOW, SlidingWindow
from clickrank.plans import catalog
from clickrank.session import session_builder
from clickrank.sources.tables import ACCOUNT_BANS, BEHAVIOR_EVENTS, OFFSET_COMMITS
from clickrank.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic
from clickrank.streaming.job import CATCH_UP, RunUntil, StreamOptions

JOBS: list[Callable[..., Any]] = [
    leaderboards.report_top_items,
    leaderboards.rank_topic_items,
    leaderboards.rank_logged_items,
    leaderboards.rank_logged_pages,
    backfill.backfill_item_reports,
    live.log_item_ranking_changes,
    publishing.publish_log_files,
    publishing.publish_and_rank_items,
    takeover.take_over_group,
    takeover.consume_backlog,
    ingest.ingest_behavior_files,
    ingest.ingest_access_files,
    ingest.ingest_topic,
    rejects.quarantine_folder,
    strict_load.load_folder_strictly,
    incremental.add_folder_to_counts,
    history.roll_up_counts,
    leaderboards.count_item_events,
    leaderboards.rank_item_events,
    leaderboards.rank_page_events,
    live.keep_item_leaderboard,
    live.keep_page_leaderboard,
    late_events.count_items_keeping_late,
    late_events.count_pages_keeping_late,
    corrections.publish_boards,
    corrections.repair_boards,
    monitors.alert_on_floods,
    monitors.track_sessions,
    monitors.list_frequent_pages,
    monitors.match_purchases,
    reach.add_to_reach,
    scoring.run_view_forecast,
    scoring.run_cart_prediction,
    scoring.run_recommender,
    scoring.run_gaming_detection,
    scoring.run_burst_review,
    catalog.query,
]

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_PARSERS = {"behavior": parse_behavior_lines, "access": parse_access_lines}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m`` or ``1h``."""
    match = re.fullmatch(rf"([0-9]+)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a number and one of {', '.join(_UNITS)}, not {text!r}"
        )
    return int(match[1]) * _UNITS[match[2]]


def start_position(text: str) -> str | dict[int, int]:
    """Parse Kafka starting offsets: ``latest``, ``earliest``, or partition:offset pairs such as ``0:17,1:4``."""
    if text in ("latest", "earliest"):
        return text
    return dict(
        map(int, partition_offset.split(":")) for partition_offset in text.split(",")
    )


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair such as ``security.protocol=SSL``."""
    name, value = text.split("=", 1)
    return name, value


# Job parameters set by a single flag, mapped to (flag, type, help text).
_FLAGS = {
    "input_folder": ("--input", str, "folder in which the input files land"),
    "output_folder": (
        "--output",
        str,
        "folder for the job's tables and saved progress",
    ),
    "data_folder": ("--data", str, "folder of stored tables"),
    "save_to": ("--output", str, "new folder to write the result to, as Parquet"),
    "n": ("--top", int, "places per ranking"),
    "delay": ("--delay", duration, "how far events may be out of order"),
    "zone": (
        "--zone",
        str,
        "time zone of written times, such as Asia/Shanghai or +08:00",
    ),
    "console": (
        "--console",
        bool,
        "also print each report or change once it is stored",
    ),
    "drop_retries": (
        "--drop-retries",
        bool,
        "count records with equal fields as one event",
    ),
    "batch_limit": (
        "--batch-limit",
        int,
        "most files, or Kafka records, in a micro-batch",
    ),
    "view": ("--view", str, "name of the counts in SQL"),
    "group": ("--group", str, "consumer group"),
    "threshold": ("--threshold", int, "requests per minute that make a flood"),
    "gap": ("--gap", duration, "longest pause within a visit"),
    "min_share": (
        "--min-share",
        float,
        "least share of an hour's requests to be listed",
    ),
    "lookback": ("--lookback", duration, "how long before a purchase a view counts"),
    "cutoff": (
        "--cutoff",
        datetime.fromisoformat,
        "end of the training data, in UTC unless it has an offset",
    ),
    "as_of": (
        "--as-of",
        datetime.fromisoformat,
        "time of this run, from which ages are measured",
    ),
    "hourly_after": (
        "--hourly-after",
        duration,
        "age at which counts are merged into hours",
    ),
    "daily_after": (
        "--daily-after",
        duration,
        "age at which counts are merged into days",
    ),
    "end_time": (
        "--end-time",
        datetime.fromisoformat,
        "stop at the first record stored at or after this time",
    ),
    "fallback": (
        "--fallback",
        takeover.Fallback,
        "where a partition without a position starts: earliest or latest",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the process arguments) and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("clickrank").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    parameters = inspect.signature(args.job).parameters
    result = args.job(
        **{name: _resolve_argument(name, args, spark) for name in parameters}
    )
    if args.show:
        for output in result if isinstance(result, tuple) else [result]:
            if isinstance(output, DataFrame):
                output.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="clickrank", description="Sliding-window leaderboards on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_help_summary(job),
            description=_get_help_text(job),
            formatter_class=_HelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_flags(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


class _HelpFormatter(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Help formatter that shows default values and preserves docstring line breaks."""


def _get_help_text(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_help_summary(function: Callable[..., Any]) -> str:
    return _get_help_text(function).splitlines()[0]


def _add_flags(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = subparser.add_argument
    match parameter.name:
        case "spark":
            pass
        case "window":
            add(
                "--size",
                type=duration,
                default=DEFAULT_WINDOW.size,
                help="length of a window",
            )
            add(
                "--slide",
                type=duration,
                default=DEFAULT_WINDOW.slide,
                help="time from one window to the next",
            )
        case "topic":
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--brokers", help="Kafka bootstrap servers")
            source_group.add_argument(
                "--records", help="folder of stored records, in place of brokers"
            )
            add("--topic", default=DEFAULT_TOPIC, help="name of the topic")
            add(
                "--start",
                type=start_position,
                help="first Kafka offsets: latest (if unset), earliest or as 0:17,1:4",
            )
            add(
                "--kafka",
                type=setting,
                action="append",
                metavar="NAME=VALUE",
                help="a Kafka client property",
            )
            add(
                "--partitions",
                type=int,
                default=0,
                help="number of Kafka partitions, if a group lacks the last ones",
            )
        case "options":
            add(
                "--until",
                type=RunUntil,
                choices=RunUntil,
                default=CATCH_UP.until,
                help="when the run returns",
            )
            add(
                "--batch-limit",
                type=int,
                help="most files, or Kafka records, in a micro-batch",
            )
            add(
                "--release-every",
                type=duration,
                help="close windows in groups this far apart, to save state",
            )
            add(
                "--max-clock-lead",
                type=duration,
                help="set aside events dated this long after their arrival",
            )
            add(
                "--trigger-interval",
                type=duration,
                default=CATCH_UP.trigger_interval,
                help="time between looks",
            )
            _add_malformed_flag(subparser)
        case "on_malformed":
            _add_malformed_flag(subparser)
        case "parser":
            add("--kind", choices=_PARSERS, required=True, help="format of the log")
        case "events" | "commits" | "bans":
            add(
                f"--{parameter.name}",
                required=True,
                help=f"Parquet table of {parameter.name}",
            )
        case "name":
            add(
                "name",
                choices=catalog.QUERIES,
                metavar="name",
                help="one of the queries below",
            )
            subparser.epilog = "\n".join(
                f"{name}\n    {_get_help_summary(query)}"
                for name, query in catalog.QUERIES.items()
            )
        case name:
            flag, arg_type, text = _FLAGS[name]
            if arg_type is bool:
                add(flag, dest=name, action="store_true", help=text)
            elif parameter.default is inspect.Parameter.empty:
                add(
                    flag,
                    dest=name,
                    type=arg_type,
                    required=True,
                    default=argparse.SUPPRESS,
                    help=text,
                )
            else:
                add(
                    flag, dest=name, type=arg_type, default=parameter.default, help=text
                )


def _add_malformed_flag(subparser: argparse.ArgumentParser) -> None:
    text = "what to do with lines that cannot be read"
    subparser.add_argument(
        "--on-malformed",
        type=OnMalformed,
        choices=OnMalformed,
        default="quarantine",
        help=text,
    )


def _resolve_argument(name: str, args: argparse.Namespace, spark: SparkSession) -> Any:
    match name:
        case "spark":
            return spark
        case "window":
            return SlidingWindow(args.size, args.slide)
        case "topic" if args.brokers:
            kafka_options = {f"kafka.{name}": value for name, value in args.kafka or ()}
            starting_offsets = args.start or "latest"
            return KafkaTopic(
                args.brokers,
                args.topic,
                starting_offsets,
                kafka_options,
                args.partitions,
            )
        case "topic" if args.start or args.kafka or args.partitions:
            raise SystemExit(
                "--start, --kafka and --partitions apply to --brokers only"
            )
        case "topic":
            return FolderTopic(args.records, args.topic)
        case "options":
            return StreamOptions(
                **{
                    field.name: getattr(args, field.name)
                    for field in fields(StreamOptions)
                }
            )
        case "parser":
            return _PARSERS[args.kind]
        case "events":
            return spark.read.schema(BEHAVIOR_EVENTS.schema).parquet(args.events)
        case "bans":
            return spark.read.schema(ACCOUNT_BANS.schema).parquet(args.bans)
        case "commits":
            return spark.read.schema(OFFSET_COMMITS.schema).parquet(args.commits)
        case _:
            return getattr(args, name)
