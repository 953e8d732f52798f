"""Data quality checks for bronze records: validation, volume and ingestion gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    octet_length,
    posexplode_outer,
    to_json,
    when,
)

from spate.functions.times import parse_iso_time, seconds_between, time_bucket_index
from spate.plans.layers.responses import ITEM_ID, READING_FIELDS, with_items
from spate.sources.dated import DATE_COLUMN, filter_by_dates, overwrite_date_partitions
from spate.sources.topics import READING_TOPICS
from spate.sources.versioned import VersionedTable

_MAX_GAP_COLUMN = "longest_silence_seconds"


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return one row per invalid record or item, with the first matching ``reason`` and the ``offending_text``.

    Record-level reasons are ``no_data``, ``bad_json`` and ``no_items``. Item-level reasons are ``no_id`` and, for
    readings, ``bad_time`` and ``bad_value``. For items, ``offending_text`` contains the validated fields.
    """
    metadata_columns = ("topic", "date_str", "kafka_timestamp")
    item, record_error = col("item"), col("fault")
    parsed = with_items(records, READING_FIELDS).withColumn(
        "data", when(record_error.isNotNull(), col("data"))
    )
    exploded = parsed.select(
        *metadata_columns,
        "fault",
        "data",
        posexplode_outer("items").alias("position", "item"),
    )

    time_field = READING_FIELDS["date_time"]
    value_field = READING_FIELDS["value"]
    reason = (
        when(col("position").isNull(), record_error)
        .when(ITEM_ID.of(item).isNull(), "no_id")
        .when(~col("topic").isin(*READING_TOPICS), None)
        .when(
            parse_iso_time(time_field.of(item), need_seconds=True).isNull(), "bad_time"
        )
        .when(value_field.is_present(item) & value_field.of(item).isNull(), "bad_value")
    )
    validation_results = exploded.select(
        *metadata_columns,
        (col("position") + 1).alias("item_no"),
        ITEM_ID.of(item).alias("item_id"),
        reason.alias("reason"),
        coalesce("data", to_json(item)).alias("offending_text"),
    )
    return validation_results.filter(col("reason").isNotNull())


def quarantine(
    records: DataFrame, path: str, dates: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the quarantine partitions for ``dates`` (default: all dates in ``records``) and return the table."""
    records = filter_by_dates(records, dates)
    table = VersionedTable(
        records.sparkSession, path, partition_by=["topic", DATE_COLUMN]
    )
    overwrite_date_partitions(table, find_invalid_records(records), records, dates)
    return table.read()


def payload_counts(records: DataFrame) -> DataFrame:
    """Compute response and item counts, payload sizes and the longest gap per topic and landing date.

    Aggregation runs in stages to avoid sorting a topic's entire day. Records are grouped by timestamp, then gaps
    are measured within each minute, and finally across minute boundaries.
    """
    group_keys = ("topic", "date_str")
    sent_at = col("kafka_timestamp")
    items = col("items")
    count_aggs = {
        "record_count": count("*"),
        "unreadable_count": count_if(items.isNull()),
        "empty_count": count_if(items == 0),
        "item_count": F.sum(coalesce(items, lit(0))),
    }
    max_aggs = {
        "max_items": F.max(items),
        "max_bytes": F.max("bytes"),
        _MAX_GAP_COLUMN: when(count("*") > 1, 0.0),
    }

    def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
        """Merge intervals by key, including the gaps between them when computing the longest gap."""
        gap_seconds = seconds_between(
            lag("last").over(Window.partitionBy(*keys).orderBy("first")), col("first")
        )
        return (
            intervals.withColumn(
                _MAX_GAP_COLUMN, greatest(_MAX_GAP_COLUMN, gap_seconds)
            )
            .groupBy(*keys)
            .agg(
                *[F.sum(name).alias(name) for name in count_aggs],
                *[F.max(name).alias(name) for name in (*max_aggs, "last")],
                F.min("first").alias("first"),
            )
        )

    sizes = with_items(records, {"id": ITEM_ID}).withColumns(
        {
            "items": array_size(items).cast("long"),
            "bytes": octet_length("data").cast("long"),
        }
    )
    per_timestamp = sizes.groupBy(*group_keys, sent_at).agg(
        *[agg.alias(name) for name, agg in (count_aggs | max_aggs).items()]
    )
    per_timestamp = per_timestamp.withColumns(
        {
            "first": sent_at,
            "last": sent_at,
            "minute": time_bucket_index(sent_at, timedelta(minutes=1)),
        }
    )
    return merge_intervals(
        merge_intervals(per_timestamp, *group_keys, "minute"), *group_keys
    ).drop("first", "last")
