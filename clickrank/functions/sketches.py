"""Wrappers for Spark's SQL-only frequent-items sketch functions, sized by error tolerance.

Estimates never undercount, and overcount by at most ``error`` times the row count. Items with a count below twice that
bound may be missing from the result.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

# The maximum error of a sketch with m counters is this factor * row count / m.
_SKETCH_ERROR_FACTOR = 3.5 * 0.75


def _max_items_tracked(error: float) -> Column:
    return lit(math.ceil(_SKETCH_ERROR_FACTOR / error))


def frequent_items(value: Column, limit: int, error: float) -> Column:
    """Aggregate function: return up to ``limit`` of the most frequent values as structs of ``item`` and ``count``."""
    return call_function("approx_top_k", value, lit(limit), _max_items_tracked(error))


def frequent_items_sketch(value: Column, error: float) -> Column:
    """Aggregate function: build a mergeable frequent-items sketch of the values."""
    return call_function("approx_top_k_accumulate", value, _max_items_tracked(error))


def merge_frequent_items(sketch: Column, limit: int, error: float) -> Column:
    """Aggregate function: merge a group of sketches and return the top values, as ``frequent_items`` does."""
    merged = call_function("approx_top_k_combine", sketch, _max_items_tracked(error))
    return call_function("approx_top_k_estimate", merged, lit(limit))
