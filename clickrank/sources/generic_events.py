"""Adapter for generic event tables that store the item ID in a JSON field."""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, from_json, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clickrank.functions.epoch import from_local_timestamp
from clickrank.operators.hits import VIEW

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_generic_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the ``events`` table, whose timestamp column may be stored with or without a time zone."""
    return spark.read.parquet(f"{data_folder}/events.parquet")


def as_behavior_events(
    events: DataFrame, view_type: str = "view", item_field: str = "k"
) -> DataFrame:
    """Convert events of type ``view_type`` to view events with ``user_id``, ``item_id``, ``behavior`` and ``ts``.

    ``item_id`` is the top-level ``item_field`` of the JSON object in ``props`` if that is a 64-bit integer, quoted or
    not, and null otherwise. Timestamps without a time zone are interpreted as UTC.
    """
    is_timestamp_ntz = isinstance(events.schema["ts"].dataType, TimestampNTZType)
    raw_item_id = col("item")
    return (
        events.filter(col("event_type") == view_type)
        # The explode blocks predicate pushdown, so downstream filters on the item do not re-parse the JSON.
        .select(
            "user_id",
            "ts",
            explode(array(_extract_json_field(col("props"), item_field))).alias("item"),
        ).select(
            "user_id",
            when(
                raw_item_id.rlike(r"\A-?[0-9]+\z"), raw_item_id.try_cast("bigint")
            ).alias("item_id"),
            lit(VIEW).alias("behavior"),
            (from_local_timestamp(col("ts")) if is_timestamp_ntz else col("ts")).alias(
                "ts"
            ),
        )
    )


def _extract_json_field(json_col: Column, field_name: str) -> Column:
    # Spark ignores anything after the first JSON value, so wrap the document in an array and append a random
    # sentinel. The sentinel is parsed as the second element only if the document is exactly one value.
    sentinel = uuid.uuid4().hex
    schema = ArrayType(StructType([StructField(field_name, StringType())]))
    json_array = concat(
        lit("["), json_col, lit(f",{json.dumps({field_name: sentinel})}]")
    )
    values = from_json(json_array, schema, _STRICT_JSON_OPTIONS)[field_name]
    return when(get(values, 1) == sentinel, get(values, 0))
