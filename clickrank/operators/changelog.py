"""Changelogs between two table snapshots, with inserts and retractions distinguished by ``is_insert``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return retractions for rows found only in ``before`` and inserts for rows found only in ``after``.

    Neither input may contain duplicate rows.
    """
    flagged = before.withColumn("is_insert", lit(False)).unionByName(
        after.withColumn("is_insert", lit(True))
    )
    net_changes = (
        flagged.groupBy(*after.columns).agg(_net_inserts()).filter(col("net") != 0)
    )
    return net_changes.select((col("net") > 0).alias("is_insert"), *after.columns)


def apply_changes(changes: DataFrame) -> DataFrame:
    """Rebuild a table from its changelog, keeping the rows that have more inserts than retractions."""
    columns = [name for name in changes.columns if name != "is_insert"]
    return (
        changes.groupBy(*columns).agg(_net_inserts()).filter(col("net") > 0).drop("net")
    )


def _net_inserts() -> Column:
    return F.sum(when(col("is_insert"), 1).otherwise(-1)).alias("net")
