"""Sliding-window leaderboards for clickstreams and web access logs, in batch and streaming modes."""

from clickrank.operators.hits import ITEM_VIEWS, PAGE_REQUESTS, Hits
from clickrank.operators.parsing import (
    OnMalformed,
    parse_access_lines,
    parse_behavior_lines,
)
from clickrank.operators.ranking import leaderboard
from clickrank.operators.reports import ReportLayout, leaderboard_reports
from clickrank.operators.windows import SlidingWindow, window_counts
from clickrank.streaming.job import RunUntil, StreamOptions

__all__ = [
    "ITEM_VIEWS",
    "PAGE_REQUESTS",
    "Hits",
    "OnMalformed",
    "ReportLayout",
    "RunUntil",
    "SlidingWindow",
    "StreamOptions",
    "leaderboard",
    "leaderboard_reports",
    "parse_access_lines",
    "parse_behavior_lines",
    "window_counts",
]
