"""Maintenance operations for the readings tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    lit,
    max_by,
    month,
    struct,
    transform,
    when,
    year,
)
from pyspark.sql.types import StructField

from spate.functions import json_values
from spate.functions.times import time_literal, week_start
from spate.operators.frames import stack
from spate.operators.ranking import LOAD_TIME
from spate.operators.superseded import IS_LATEST, mark_latest_loads
from spate.plans.codes import ERROR_CODE
from spate.plans.layers import responses, serving
from spate.sources import topics
from spate.sources.compression import compact_files
from spate.sources.versioned import Commit, VersionedTable
from spate.workspace import cached

# Maps each column of the live readings table to its JSON key in a response item.
LIVE_READING_KEYS = {"reading_id": "@id", "water_level": "value", "quality": "quality"}

_STRICT_PARSERS = {
    "double": json_values.json_number,
    "bigint": json_values.json_long,
    "int": json_values.json_int,
    "boolean": json_values.json_boolean,
}


def nullify_error_codes(
    table: VersionedTable, error_code: float = ERROR_CODE
) -> Commit:
    """Set ``water_level`` to null where it equals the sensor error code."""
    return table.update(col("water_level") == error_code, {"water_level": None})


def delete_readings_before(table: VersionedTable, cutoff_date: date) -> Commit:
    """Delete readings taken before ``cutoff_date``. Rows with a null timestamp are retained."""
    return table.delete(col("reading_datetime") < time_literal(cutoff_date))


def write_partitioned_by_week(readings: DataFrame, path: str) -> VersionedTable:
    """Write all rows, partitioned by the ``week`` of the reading. Null timestamps get their own partition.

    With this layout, merging recent polls rewrites only a few partitions, and old weeks are dropped without a rewrite.
    """
    spark = readings.sparkSession
    table = VersionedTable(
        spark,
        path,
        partition_by=["week"],
        write_options=compact_files(spark, "parquet"),
    )
    table.overwrite(_with_week(readings).hint("rebalance", "week"))
    return table


def write_history(history: DataFrame, path: str) -> VersionedTable:
    """Write the most recently loaded record for each reading, partitioned by week."""
    return write_partitioned_by_week(
        mark_latest_loads(history, "reading_id").filter(IS_LATEST).drop(IS_LATEST), path
    )


def merge_polled_history(table: VersionedTable, records: DataFrame) -> Commit:
    """Upsert historical readings from bronze records into a `write_history` table, keeping the latest poll of each."""
    items = serving.parse_serving_items(records, topics.HISTORICAL_READINGS)
    return table.merge(
        _with_week(serving.to_serving_rows(items, topics.HISTORICAL_READINGS)),
        ["reading_id"],
        [LOAD_TIME],
    )


def _with_week(readings: DataFrame) -> DataFrame:
    return readings.withColumn("week", week_start(col("reading_datetime")))


def append_valid_responses(
    table: VersionedTable,
    records: DataFrame,
    rejects_path: str,
    json_keys: Mapping[str, str] = LIVE_READING_KEYS,
) -> Commit:
    """Append items from responses that match the table schema, and record rejections in ``rejects_path``.

    An entire response is rejected if it cannot be parsed, an item has no id, or a field's JSON type does not match
    its column (e.g. a quoted number for a numeric column). ``json_keys`` maps each column to its JSON key in an
    item. All valid responses are appended in a single commit.
    """
    columns = [column for column in table.commit().schema if column.name != LOAD_TIME]
    fields = {
        column.name: _strict_field(json_keys[column.name], column) for column in columns
    }

    def get_validation_error(item: Column) -> Column:
        type_errors = [
            when(field.is_present(item) & field.of(item).isNull(), f"wrong_type:{name}")
            for name, field in fields.items()
            if field.convert
        ]
        return coalesce(
            when(responses.ITEM_ID.of(item).isNull(), "no_id"), *type_errors
        )

    reason = coalesce(
        "fault", array_min(transform("items", get_validation_error))
    ).alias("reason")
    validation_results = responses.with_items(records, fields).select(
        "date_str", "kafka_timestamp", "items", reason
    )
    with cached(validation_results):
        valid_responses = validation_results.filter(
            col("reason").isNull()
        ).withColumnRenamed("kafka_timestamp", LOAD_TIME)
        validation_results.filter(col("reason").isNotNull()).drop("items").write.mode(
            "append"
        ).parquet(rejects_path)
        return table.append(responses.flatten_items(valid_responses, fields, LOAD_TIME))


def _strict_field(key: str, column: StructField) -> responses.Field:
    parser = _STRICT_PARSERS.get(column.dataType.simpleString())
    return responses.typed_field(key, parser) if parser else responses.Field(key)


def consolidate_readings(live: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate readings across both feeds, keeping the latest load and preferring the historical feed on ties.

    ``deliveries`` counts the input rows per reading, and ``was_corrected`` is true if their water levels differ.
    """
    combined = stack(
        [live.withColumn("priority", lit(0)), history.withColumn("priority", lit(1))]
    )
    reading_struct = struct(
        "station_id", "measure", "reading_datetime", "water_level", LOAD_TIME
    )
    readings = combined.groupBy("reading_id").agg(
        max_by(reading_struct, struct(LOAD_TIME, "priority")).alias("latest"),
        count("*").alias("deliveries"),
        coalesce(F.min("water_level") < F.max("water_level"), lit(False)).alias(
            "was_corrected"
        ),
    )
    return readings.select("reading_id", "latest.*", "deliveries", "was_corrected")


def write_partitioned_by_month(
    readings: DataFrame, path: str, file_format: str = "orc"
) -> DataFrame:
    """Overwrite a table partitioned by year and month, and read it back. Null timestamps get their own partition."""
    df = readings.withColumns(
        {"year": year("reading_datetime"), "month": month("reading_datetime")}
    )
    writer = (
        df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy("year", "month").save(path)
    return (
        readings.sparkSession.read.format(file_format)
        .schema(df.schema)
        .load(path)
        .select(*readings.columns)
    )
