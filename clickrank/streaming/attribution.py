"""Attribution of purchases to preceding views.

A stream-stream join would pair every purchase with every earlier view and send a hot (user, item) key to one task.
Instead, events are buffered in the state store as bundles and matched using running counts once they are emitted.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    unix_millis,
    when,
    window,
)

from clickrank.functions.epoch import HOUR, format_interval, to_millis, period_number
from clickrank.operators.hits import BUY, VIEW
from clickrank.operators.ordered import count_in_range
from clickrank.operators.windows import FIRST_WINDOW, LAST_WINDOW, SlidingWindow
from clickrank.streaming.bundles import BUNDLE_COL, bundle_events, unbundle_events
from clickrank.streaming.windows import filter_after_watermark


@dataclass(frozen=True)
class PurchaseMatcher:
    """Counts a buyer's distinct views of the item in the ``lookback`` interval before a purchase, bounds inclusive.

    Purchases are finalized in periods of ``settle_every``, once the watermark passes the end of the period.
    """

    lookback: timedelta = HOUR
    settle_every: timedelta = HOUR

    def settled(self, events: DataFrame) -> DataFrame:
        """Return an append-mode stream of bundles with each period's purchases and their candidate views."""
        sliding_window = SlidingWindow(
            self.lookback + self.settle_every, self.settle_every
        )
        window_col = window(
            "ts",
            format_interval(sliding_window.size),
            format_interval(sliding_window.slide),
        )
        is_relevant = (
            col("behavior").isin(VIEW, BUY)
            & isnotnull("user_id")
            & isnotnull("item_id")
        )
        time_ms = unix_millis("ts").alias("time_ms")
        start_ms = unix_millis("window.start")
        relevant_events = filter_after_watermark(events, is_relevant).select(
            "user_id",
            "item_id",
            time_ms,
            (col("behavior") == VIEW).alias("is_view"),
            "ts",
            *sliding_window.span()
        )
        return (
            bundle_events(
                relevant_events, shared=[FIRST_WINDOW, LAST_WINDOW, "is_view"]
            )
            .select(window_col, time_ms, "is_view", BUNDLE_COL)
            .filter(
                col("is_view") | (col("time_ms") >= start_ms + to_millis(self.lookback))
            )
            .groupBy("window", "is_view", BUNDLE_COL)
            .count()
            .select(start_ms.alias("period"), "is_view", BUNDLE_COL)
        )

    def matches(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per purchase in a micro-batch of ``settled``. The batch is scanned more than once.

        Events are sorted per user, item and lookback-sized time bucket, together with the previous bucket's views.
        Most views have no purchase in their own bucket or the next, and are filtered out first.
        """
        bucket = period_number(col("time_ms"), self.lookback)
        keys = ["user_id", "item_id", "period"]
        views = unbundle_events(batch_df.filter(col("is_view")))
        purchases = unbundle_events(batch_df.filter(~col("is_view")))
        lookback_buckets = purchases.select(
            *keys, explode(array(bucket - 1, bucket)).alias("stretch")
        ).distinct()
        candidate_views = views.withColumn("stretch", bucket).join(
            lookback_buckets.hint("merge"), [*keys, "stretch"], "left_semi"
        )
        window_spec = Window.partitionBy(*keys, "stretch").orderBy("time_ms")
        view_cnt = count_in_range(
            col("viewed"), window_spec, -to_millis(self.lookback), 1
        )
        last_view_ms = F.max(when(col("viewed"), col("time_ms"))).over(window_spec)
        return (
            purchases.unionByName(candidate_views.drop("stretch"))
            .groupBy(*keys, "time_ms")
            .agg(
                bool_or("is_view").alias("viewed"),
                bool_or(~col("is_view")).alias("bought"),
            )
            .withColumn("stretch", explode(array(bucket, bucket + 1)))
            .withColumns(
                {"view_cnt": view_cnt, "last_view_ms": when(view_cnt > 0, last_view_ms)}
            )
            .filter(col("bought") & (col("stretch") == bucket))
            .select(
                "user_id",
                "item_id",
                col("time_ms").alias("buy_ms"),
                "view_cnt",
                "last_view_ms",
            )
        )
