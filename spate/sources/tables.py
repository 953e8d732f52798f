"""Explicit schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spate.sources.file_streams import build_rate_limited_reader
from spate.sources.filesystem import FileSystem

_READINGS_SCHEMA = (
    "reading_id string, station_id string, measure string, reading_datetime timestamp_ntz, water_level double, "
    "processed_at timestamp_ntz"
)

SCHEMAS = {
    "topic_messages": (
        "topic string, kafka_partition bigint, kafka_offset bigint, kafka_timestamp timestamp_ntz, payload binary"
    ),
    "bronze_records": (
        "topic string, data string, kafka_timestamp timestamp_ntz, ingest_timestamp timestamp_ntz, date_str string"
    ),
    "landed_files": "file_path string, body string",
    "bronze_objects": "file_path string, topic string, date_str string, body binary",
    "chart_images": "file_path string, body binary",
    "stations": (
        "station_id string, station_name string, station_type string, river_name string, town string, "
        "latitude double, longitude double, processed_at timestamp_ntz"
    ),
    "flood_areas": (
        "area_id string, label string, county string, river_or_sea string, latitude double, longitude double, "
        "processed_at timestamp_ntz"
    ),
    "flood_warnings": (
        "warning_id string, flood_area_id string, area_name string, county string, description string, "
        "is_tidal boolean, message string, severity string, severity_level int, time_raised timestamp_ntz, "
        "time_severity_changed timestamp_ntz, time_message_changed timestamp_ntz, processed_at timestamp_ntz"
    ),
    "water_levels": _READINGS_SCHEMA,
    "historical_readings": _READINGS_SCHEMA,
    "live_readings": _READINGS_SCHEMA,
    "station_changes": (
        "change_id bigint, station_id string, commit_version bigint, committed_at timestamp_ntz, change_type string, "
        "station_name string, river_name string, town string, status string"
    ),
}

SERVING_TABLES = (
    "stations",
    "water_levels",
    "historical_readings",
    "flood_warnings",
    "flood_areas",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, dropping any partition columns that are not in its schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .selectExpr(*_column_names(name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, skip_lost_files: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream of its existing and newly added files.

    By default, the stream fails if a file is deleted before it is read. Set ``skip_lost_files`` for tables whose dates
    are reloaded while the stream runs, since the rows of a replaced file are redelivered in a new one.
    """
    reader = build_rate_limited_reader(
        spark, recursiveFileLookup=True, ignoreMissingFiles=skip_lost_files
    ).schema(SCHEMAS[name])
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables that exist in ``data_dir``. The existence check does not trigger a Spark job."""
    filesystem = FileSystem(spark)
    return {
        name: read_table(spark, data_dir, name)
        for name in names
        if filesystem.exists(table_path(data_dir, name))
    }


def read_serving_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five serving tables used by the analytics queries, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in SERVING_TABLES}


def _column_names(table_name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
