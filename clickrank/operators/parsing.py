"""Parse raw log lines into typed events, in both batch and streaming queries."""

from collections.abc import Mapping
from enum import StrEnum
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    inline,
    isnull,
    lit,
    raise_error,
    replace,
    size,
    split,
    struct,
    timestamp_seconds,
    try_make_timestamp_ntz,
    when,
)

from clickrank.functions.epoch import from_local_timestamp
from clickrank.functions.text import split_leading_fields, parse_strict_integer

MAX_EPOCH_SECONDS = 9_999_999_999

# Access log timestamp format: day/month/year:hour:minute:second.
_ACCESS_TIME_PATTERN = (
    r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)


class OnMalformed(StrEnum):
    """Policy for handling malformed lines."""

    QUARANTINE = "quarantine"
    DROP = "drop"
    FAIL = "fail"


class ParsedLines(NamedTuple):
    """All input rows with their parsed event ``fields``, plus a rejection ``reason`` for malformed lines."""

    rows: DataFrame
    fields: list[str]

    @property
    def events(self) -> DataFrame:
        """The valid rows, with parsed fields in place of the raw line."""
        return self.rows.filter(col("reason").isNull()).drop("line", "reason")

    @property
    def rejects(self) -> DataFrame:
        """The malformed rows, with their original columns and the rejection reason."""
        return self.rows.filter(col("reason").isNotNull()).drop(*self.fields)


class LineParser(Protocol):
    """A parser for one log format, such as ``parse_behavior_lines``."""

    def __call__(self, lines: DataFrame, strict: bool = False) -> ParsedLines: ...


def parse_behavior_lines(lines: DataFrame, strict: bool = False) -> ParsedLines:
    """Parse ``user,item,category,behavior,epoch seconds`` from the ``line`` column.

    There is no quoting or trimming, and extra fields are ignored. With ``strict``, a malformed line fails the query.
    """
    df = lines.withColumn("fields", split_leading_fields("line", ",", 5)).withColumns(
        {
            "user_id": parse_strict_integer(_field(0)),
            "item_id": parse_strict_integer(_field(1)),
            "category_id": parse_strict_integer(_field(2), "int"),
            "behavior": _field(3),
            "seconds": parse_strict_integer(_field(4)),
        }
    )
    df = df.withColumn(
        "ts",
        when(
            col("seconds").between(0, MAX_EPOCH_SECONDS), timestamp_seconds("seconds")
        ),
    )
    reject_rules = {
        "too_few_fields": size("fields") < 5,
        "bad_user_id": isnull("user_id"),
        "bad_item_id": isnull("item_id"),
        "bad_category_id": isnull("category_id"),
        "bad_time": isnull("ts"),
    }
    return _validate_rows(
        df,
        lines.columns,
        ["user_id", "item_id", "category_id", "behavior", "ts"],
        reject_rules,
        strict,
    )


def parse_access_lines(
    lines: DataFrame, strict: bool = False, zone: str = "UTC"
) -> ParsedLines:
    """Parse ``ip user - day/month/year:hour:minute:second offset method url`` from the ``line`` column.

    Fields are separated by single spaces. The timestamp must be valid and no earlier than 1970, and is interpreted in
    ``zone``; the offset and any extra fields are ignored. With ``strict``, a malformed line fails the query.
    """
    time_parts = split(replace(_field(3), lit("/"), lit(":")), ":").try_cast(
        "array<int>"
    )
    day, month, year, hour, minute, second = (
        get("time_parts", index) for index in range(6)
    )
    local_ts = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    df = (
        lines.withColumn("fields", split_leading_fields("line", " ", 7))
        .withColumn(
            "time_parts", when(_field(3).rlike(_ACCESS_TIME_PATTERN), time_parts)
        )
        .withColumns(
            {
                "ip": _field(0),
                "user_id": _field(1),
                "ts": when(
                    (year >= 1970) & (second < 60), from_local_timestamp(local_ts, zone)
                ),
                "http_method": _field(5),
                "url": _field(6),
            }
        )
    )
    reject_rules = {
        "too_few_fields": size("fields") < 7,
        "bad_time_format": isnull("time_parts"),
        "impossible_time": isnull("ts"),
    }
    return _validate_rows(
        df,
        lines.columns,
        ["ip", "user_id", "ts", "http_method", "url"],
        reject_rules,
        strict,
    )


def _field(index: int) -> Column:
    return get("fields", index)


def _validate_rows(
    df: DataFrame,
    passthrough_cols: list[str],
    fields: list[str],
    reject_rules: Mapping[str, Column],
    strict: bool,
) -> ParsedLines:
    """Set each row's ``reason`` to the name of the first matching rule in ``reject_rules``."""
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    if strict:
        message = format_string("malformed log line (%s): %s", reason, "line")
        reason = when(reason.isNotNull(), raise_error(message)).cast("string")
    # A generator blocks predicate pushdown. With a plain projection, each filter would re-parse and validate the line.
    parsed_cols = inline(array(struct(*fields, "reason")))
    return ParsedLines(
        df.withColumn("reason", reason).select(*passthrough_cols, parsed_cols), fields
    )
