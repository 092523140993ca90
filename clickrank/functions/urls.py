"""Column functions for request URLs. Case, percent-encoding and Unicode form are not normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split_part, substring_index, when

ITEM_PAGE_PREFIX = "/item/"


def url_path(url: Column) -> Column:
    """Strip the query string and fragment from a request URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def site_section(path: Column) -> Column:
    """Return the first segment of an absolute path, or an empty string for any other path."""
    return when(path.startswith("/"), split_part(path, lit("/"), lit(2))).otherwise("")


def item_page_path(item_id: Column) -> Column:
    """Build the URL path of an item's page."""
    return concat(lit(ITEM_PAGE_PREFIX), item_id.cast("string"))
