"""Event filters and grouping keys for leaderboards."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Values of the ``behavior`` column.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"


@dataclass(frozen=True)
class Hits:
    """A filter for events where ``column`` equals ``value``, counted by ``key``. Excludes null keys and timestamps."""

    key: str
    column: str
    value: str

    def condition(self) -> Column:
        """Return the filter predicate."""
        return (
            (col(self.column) == self.value)
            & col(self.key).isNotNull()
            & col("ts").isNotNull()
        )

    def of(self, events: DataFrame) -> DataFrame:
        """Return the rows of ``events`` that match the filter."""
        return events.filter(self.condition())


ITEM_VIEWS = Hits(key="item_id", column="behavior", value=VIEW)
PAGE_REQUESTS = Hits(key="url", column="http_method", value="GET")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df
