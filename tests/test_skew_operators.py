"""Verify that skew-handling operators return the same rows as the equivalent window function or join."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from clickrank.functions.epoch import floor_div
from clickrank.operators import joins
from clickrank.operators.ordered import (
    with_preceding_max,
    pair_consecutive_values,
    with_row_number,
    with_range_bucket,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    values = [
        (row_id, rng.choice("aab"), rng.randrange(-60, 60), rng.randrange(500))
        for row_id in range(300)
    ]
    return spark.createDataFrame(
        values, "id BIGINT, grp STRING, position BIGINT, value BIGINT"
    )


def test_row_numbers_continue_across_buckets(rows):
    result = with_row_number(
        with_range_bucket(rows, "position", like=rows),
        ["grp"],
        ["bucket"],
        ["position", "id"],
    )
    expected_row_num = row_number().over(
        Window.partitionBy("grp").orderBy("position", "id")
    )
    assert result.select("bucket").distinct().count() > 4
    assert collect_sorted(result, "id", "row_num") == collect_sorted(
        rows, "id", expected_row_num
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_preceding_max_excludes_ties_and_spans_buckets(rows, width):
    result = with_preceding_max(
        rows,
        ["grp"],
        "position",
        floor_div(col("position"), width),
        "value",
        name="best",
    )
    preceding_window = (
        Window.partitionBy("grp")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted(result, "id", "best") == collect_sorted(
        rows, "id", F.max("value").over(preceding_window)
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_consecutive_values_are_paired_across_buckets(rows, width):
    pairs = pair_consecutive_values(
        rows.union(rows),
        ["grp"],
        ["position", "value"],
        floor_div(col("position"), width),
    )
    sorted_values = sorted(
        {(row.grp, (row.position, row.value)) for row in rows.collect()}
    )
    expected = [
        (group, value, next_value)
        for (group, value), (next_group, next_value) in zip(
            sorted_values, sorted_values[1:]
        )
        if group == next_group
    ]
    assert collect_sorted(pairs) == expected


@pytest.fixture
def skewed_join(spark):
    """Return a function that joins and aggregates on a skewed key and returns the query plan.

    A third of the rows share one key. AQE size thresholds are lowered so this small dataset counts as skewed.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    events = session.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = events.groupBy("key").agg(count("*").alias("size"))

    def run_and_explain(capsys):
        aggregated_df = (
            joins.join_lookup(events, lookup_df, ["key"])
            .groupBy("key", "payload")
            .agg(F.sum("size").alias("size"))
        )
        total_df = aggregated_df.agg(F.sum("size"))
        assert total_df.collect()[0][0] == 30_000**2 + 60_000
        total_df.explain()
        return capsys.readouterr().out

    return run_and_explain


def test_small_lookup_table_is_broadcast(skewed_join, capsys):
    assert "BroadcastHashJoin" in skewed_join(capsys)


def test_large_lookup_table_uses_skew_join_instead_of_broadcast(
    skewed_join, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    plan = skewed_join(capsys)
    assert "Broadcast" not in plan
    assert "SortMergeJoin(skew=true)" in plan
