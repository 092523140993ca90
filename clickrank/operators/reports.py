"""Format leaderboards as text reports, one per window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from clickrank.functions.epoch import to_local_timestamp
from clickrank.operators.windows import WINDOW_END


@dataclass(frozen=True)
class ReportLayout:
    """``printf`` templates for a report: ``header`` takes the window end; ``entry`` takes the rank, key and count."""

    # The established report format. Its labels mean "window end time", "item ID" and "popularity".
    header: str = "===================窗口结束时间%s\n"
    entry: str = "No%s:商品ID = %s热门度%s\n"
    footer: str = "=====================\n\n"


DEFAULT_LAYOUT = ReportLayout()


def leaderboard_reports(
    leaderboard: DataFrame,
    key: str = "item_id",
    zone: str = "UTC",
    layout: ReportLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return ``window_end_ms``, ``report_date`` and ``report`` per window of a top-N leaderboard, in time zone ``zone``."""
    local_end = to_local_timestamp(col(WINDOW_END), zone)
    # Always include fractional seconds in the window end, as in "2024-02-28 02:05:00.0".
    end_text = concat(
        local_end.cast("string"), when(col(WINDOW_END) % 1000 == 0, ".0").otherwise("")
    )
    entry = struct(
        "row_num", format_string(layout.entry, "row_num", key, "cnt").alias("text")
    )
    entries = array_join(sort_array(collect_list(entry))["text"], "")
    return (
        leaderboard.groupBy(WINDOW_END)
        .agg(entries.alias("entries"))
        .select(
            WINDOW_END,
            local_end.cast("date").alias("report_date"),
            concat(
                format_string(layout.header, end_text), "entries", lit(layout.footer)
            ).alias("report"),
        )
    )
