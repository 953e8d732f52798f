"""Serving layer: cast, clean and rename polled items to match the reporting schema.

The feed sends a full snapshot on every poll. `overwrite_load_partitions` keeps every poll's rows in the reporting
tables. `refresh_table` keeps only the latest row per id: a field missing from that row stays null and is not
forward-filled from earlier polls.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, trim

from spate.functions.text import (
    last_segment,
    null_if_empty,
    station_of_measure,
    title_case,
)
from spate.functions.times import calendar_parts, hours_between, parse_iso_time
from spate.operators.ranking import LOAD_TIME, greatest_per_key
from spate.plans.layers import responses
from spate.sources import topics
from spate.sources.dated import DATE_COLUMN, filter_by_dates
from spate.sources.filesystem import FileSystem
from spate.sources.tables import table_path
from spate.sources.versioned import VersionedTable

_WARNING_TIME_COLUMNS = ("time_raised", "time_severity_changed", "time_message_changed")


def warning_duration_hours() -> Column:
    """Return the hours from a warning's last severity change to its last message change; negative if reversed."""
    return hours_between(
        col("time_severity_changed"), col("time_message_changed")
    ).alias("warning_duration_hours")


def reading_calendar_columns() -> list[Column]:
    """Return ``hour``, ``month`` and ``year`` columns derived from the reading timestamp."""
    parts = calendar_parts(col("reading_datetime"))
    return [parts[name].alias(name) for name in ("hour", "month", "year")]


def _short_id() -> Column:
    return null_if_empty(trim(last_segment(col("id"))))


def _reading_columns() -> dict[str, Column]:
    return {
        "reading_id": col("id"),
        "station_id": station_of_measure(col("measure")),
        "measure": col("measure"),
        "reading_datetime": parse_iso_time(col("date_time")),
        "water_level": col("value"),
    }


def _station_columns() -> dict[str, Column]:
    return {
        "station_id": _short_id(),
        "station_name": title_case(col("label")),
        "station_type": last_segment(col("type")),
        "river_name": title_case(col("river_name")),
        "town": title_case(col("town")),
        "latitude": col("lat"),
        "longitude": col("long"),
    }


def _area_columns() -> dict[str, Column]:
    name_cols = {
        name: title_case(col(name)) for name in ("label", "county", "river_or_sea")
    }
    return {
        "area_id": _short_id(),
        **name_cols,
        "latitude": col("lat"),
        "longitude": col("long"),
    }


def _warning_columns() -> dict[str, Column]:
    return {
        "warning_id": _short_id(),
        "flood_area_id": trim("flood_area_id"),
        "area_name": trim("ea_area_name"),
        "county": trim("flood_area.county"),
        "description": trim("description"),
        "is_tidal": col("is_tidal"),
        "message": trim("message"),
        "severity": trim("severity"),
        "severity_level": col("severity_level"),
        **{name: parse_iso_time(col(name)) for name in _WARNING_TIME_COLUMNS},
    }


def _current_reading_columns() -> list[Column | str]:
    return [
        "reading_id",
        "station_id",
        "reading_datetime",
        "water_level",
        *reading_calendar_columns(),
        LOAD_TIME,
    ]


def _current_warning_columns() -> list[Column | str]:
    base_cols = [
        "warning_id",
        "flood_area_id",
        "area_name",
        "county",
        "severity",
        "severity_level",
        "time_raised",
    ]
    return [*base_cols, warning_duration_hours(), LOAD_TIME]


@dataclass(frozen=True)
class ServingTableSpec:
    """A serving table's name, item fields to parse, output columns (id first) and optional latest-state columns."""

    table: str
    fields: Mapping[str, responses.Field]
    columns: Callable[[], dict[str, Column]]
    current: Callable[[], list[Column | str]] | None = None


SERVING_TABLE_SPECS = {
    topics.FLOOD_WARNINGS: ServingTableSpec(
        "flood_warnings",
        responses.WARNING_FIELDS,
        _warning_columns,
        _current_warning_columns,
    ),
    topics.FLOOD_AREAS: ServingTableSpec(
        "flood_areas", responses.AREA_FIELDS, _area_columns
    ),
    topics.WATER_LEVELS: ServingTableSpec(
        "water_levels",
        responses.READING_FIELDS,
        _reading_columns,
        _current_reading_columns,
    ),
    topics.STATIONS: ServingTableSpec(
        "stations",
        {**responses.STATION_FIELDS, "type": responses.Field("type")},
        _station_columns,
    ),
    topics.HISTORICAL_READINGS: ServingTableSpec(
        "historical_readings",
        responses.READING_FIELDS,
        _reading_columns,
        _current_reading_columns,
    ),
}


def parse_serving_items(records: DataFrame, topic: str) -> DataFrame:
    """Parse a topic's bronze records into items with all fields required by its serving table."""
    return responses.parse_topic_items(
        records, topic, SERVING_TABLE_SPECS[topic].fields
    )


def to_serving_rows(items: DataFrame, topic: str, *passthrough_cols: str) -> DataFrame:
    """Map items to the topic's serving schema, dropping rows with a null id."""
    columns = [
        column.alias(name)
        for name, column in SERVING_TABLE_SPECS[topic].columns().items()
    ]
    serving_df = items.select(
        *columns, col("kafka_timestamp").alias(LOAD_TIME), *passthrough_cols
    )
    return serving_df.filter(col(serving_df.columns[0]).isNotNull())


def get_latest_rows(records: DataFrame, topic: str) -> DataFrame:
    """Return the most recently polled row for each id in a topic's bronze records."""
    serving_df = to_serving_rows(parse_serving_items(records, topic), topic)
    get_latest_cols = SERVING_TABLE_SPECS[topic].current
    return greatest_per_key(
        serving_df.select(*get_latest_cols()) if get_latest_cols else serving_df,
        serving_df.columns[:1],
        [LOAD_TIME],
    )


def refresh_table(
    records: DataFrame, root: str, topic: str, file_format: str = "parquet"
) -> VersionedTable:
    """Atomically overwrite the topic's serving table under the lake root with the result of `get_latest_rows`."""
    table = VersionedTable(records.sparkSession, f"{root}/serving/{topic}", file_format)
    table.overwrite(get_latest_rows(records, topic))
    return table


def overwrite_load_partitions(
    items: DataFrame, topic: str, data_dir: str, dates: Sequence[str]
) -> None:
    """Overwrite the given ingestion date partitions of the topic's table in ``data_dir``, clearing any without items.

    Rows are deduplicated by id and load time. A poll ingested on several dates stays in the partition that already
    contains it, or otherwise goes to the latest date. The table is plain Parquet so that any engine can read it.
    Files are sorted by load time to enable data skipping in reports.
    """
    spark = items.sparkSession
    path = table_path(data_dir, SERVING_TABLE_SPECS[topic].table)
    serving_df = to_serving_rows(filter_by_dates(items, dates), topic, DATE_COLUMN)
    key_cols = [serving_df.columns[0], LOAD_TIME]
    observation = Observation()
    deduped_df = greatest_per_key(serving_df, key_cols, [DATE_COLUMN])
    if FileSystem(spark).exists(path):
        other_partitions_df = (
            spark.read.schema(serving_df.schema)
            .parquet(path)
            .filter(~col(DATE_COLUMN).isin(list(dates)))
        )
        deduped_df = deduped_df.join(other_partitions_df, key_cols, "anti").select(
            *serving_df.columns
        )
    deduped_df = deduped_df.sortWithinPartitions(DATE_COLUMN, LOAD_TIME).observe(
        observation, collect_set(DATE_COLUMN).alias("on")
    )
    deduped_df.write.option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).partitionBy(DATE_COLUMN).parquet(path)
    for empty_date in set(dates) - set(observation.get["on"]):
        partition_path = f"{path}/{DATE_COLUMN}={quote(empty_date, safe='')}"
        if FileSystem(spark).exists(partition_path):
            serving_df.drop(DATE_COLUMN).limit(0).write.mode("overwrite").parquet(
                partition_path
            )
