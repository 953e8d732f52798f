"""Publish responses that the pollers saved as files named ``yyyyMMdd_HHmmss_KIND.json``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    get_json_object,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

from spate.functions.json_values import field_count
from spate.functions.text import decode_utf8, last_segment
from spate.functions.times import time_literal, utc_now
from spate.operators.ranking import first_per_key
from spate.plans.layers.responses import extract_item_json
from spate.sources import topics
from spate.sources.filesystem import FileSystem
from spate.sources.folders import unseen_files
from spate.workspace import cached

_FILE_NAME_PATTERN = r"(?s)\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)_(.*)\.json\z"

# Maps a regex for the KIND part of the file name to its topic.
_TOPIC_BY_KIND = {
    "stations": topics.STATIONS,
    "latest_readings": topics.WATER_LEVELS,
    "active_floods": topics.FLOOD_WARNINGS,
    "flood_areas": topics.FLOOD_AREAS,
    "historical_.+_30d": topics.HISTORICAL_READINGS,
}

_REPORT_SCHEMA = (
    "file_path string, landed_at timestamp_ntz, topic string, item_count bigint, published boolean, reason string, "
    "n_bytes bigint, judged_at timestamp_ntz"
)


def route_files(
    files: DataFrame, max_bytes: int = topics.MAX_MESSAGE_BYTES
) -> DataFrame:
    """Return each file's ``landed_at``, ``topic`` and ``item_count``, with its ``payload`` or rejection ``reason``."""
    file_name = last_segment(col("file_path"))
    body = col("text")
    timestamp_str = when(
        file_name.rlike(_FILE_NAME_PATTERN),
        regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3 $4:$5:$6"),
    )
    topic = when(
        col("landed_at").isNotNull(),
        _topic_for_kind(regexp_extract(file_name, _FILE_NAME_PATTERN, 7)),
    )
    reason = (
        when(col("landed_at").isNull(), "irregular_name")
        .when(col("topic").isNull(), "unknown_kind")
        .when(octet_length(body) == 0, "empty_file")
        .when(col("fields").isNull(), "bad_json")
        .when(col("fields") == 0, "empty_response")
        .when(octet_length(body) > max_bytes, "too_large")
    )
    compact_json = get_json_object(body, "$").cast("binary")
    return (
        files.withColumn("text", decode_utf8(col("body")))
        .withColumns(
            {
                "landed_at": timestamp_str.try_cast("timestamp_ntz"),
                "fields": field_count(body),
            }
        )
        .withColumn("topic", topic)
        .withColumn("reason", reason)
        .select(
            "file_path",
            "landed_at",
            "topic",
            array_size(extract_item_json(body)).cast("long").alias("item_count"),
            col("reason").isNull().alias("published"),
            "reason",
            octet_length("body").cast("long").alias("n_bytes"),
            when(col("reason").isNull(), compact_json).alias("payload"),
        )
    )


def publish(files: DataFrame, broker: topics.Broker, report_path: str) -> DataFrame:
    """Publish each valid file as one message, skipping those already published, and return the updated report.

    A rejected file is revalidated when its size changes, for example if it was first read while partially written.
    """
    spark = files.sparkSession
    processed = read_report(spark, report_path).select(
        col("file_path").alias("judged_path"), "published", "n_bytes"
    )
    should_skip = processed["published"] | (
        processed["n_bytes"] == octet_length("body")
    )
    with cached(
        route_files(
            files.join(
                processed,
                (col("file_path") == col("judged_path")) & should_skip,
                "anti",
            )
        )
    ) as routed:
        if not routed.isEmpty():
            column_mapping = {"landed_at": "kafka_timestamp", "file_path": "key"}
            broker.publish(
                routed.filter("published").withColumnsRenamed(column_mapping)
            )
            report = routed.drop("payload").withColumn(
                "judged_at", time_literal(utc_now())
            )
            report.write.mode("append").parquet(report_path)
    return read_report(spark, report_path)


def publish_folder(
    spark: SparkSession, folder: str, broker: topics.Broker, report_path: str
) -> DataFrame:
    """Run `publish` incrementally on a folder, without rereading files already in the report."""
    with unseen_files(spark, folder, read_report(spark, report_path)) as files:
        return publish(files, broker, report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Return one row per processed file, with its ``published`` status and any rejection ``reason``."""
    FileSystem(spark).make_folder(report_path)
    report_entries = spark.read.schema(_REPORT_SCHEMA).parquet(report_path)
    return first_per_key(
        report_entries, ["file_path"], [desc("published"), desc("judged_at")]
    )


def _topic_for_kind(kind: Column) -> Column:
    matches = [
        when(kind.rlike(rf"(?s)\A{pattern}\z"), topic)
        for pattern, topic in _TOPIC_BY_KIND.items()
    ]
    return coalesce(*matches)
