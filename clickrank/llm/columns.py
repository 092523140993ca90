"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct


def null_to_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def row_struct() -> Column:
    """Pack all columns into a struct so they pass through an operator without column name collisions."""
    return struct("*")


def nulls_last(value: Column) -> Column:
    """Return a sort key that orders by ``value`` with nulls last."""
    return struct(value.isNull().alias("missing"), value.alias("value"))
