"""Strict parsing of text fields. Unlike a cast or the CSV reader, these functions never strip whitespace or quotes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, make_valid_utf8, split, when


def split_leading_fields(column: str, separator: str, num_fields: int) -> Column:
    """Split ``column`` into its first ``num_fields`` fields, followed by the unsplit remainder, if any.

    Trailing empty fields are dropped; other empty fields are preserved. Null is treated as an empty string.
    """
    return split(
        expr(f"trim(TRAILING '{separator}' FROM coalesce({column}, ''))"),
        separator,
        num_fields + 1,
    )


def parse_strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optional sign followed by ASCII digits. Return null for any other input or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw_bytes.cast("string"))
