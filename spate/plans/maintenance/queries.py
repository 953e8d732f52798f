"""Entry points for maintenance jobs on a data directory. Jobs that modify a table first write their own copy."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spate.operators.changelog import ChangeLog
from spate.operators.skew import ensure_min_partitions
from spate.plans.maintenance import active_warnings, readings
from spate.plans.marts.analysts import build_analyst_tables
from spate.sources import topics
from spate.sources.tables import read_serving_tables, read_table, read_tables
from spate.sources.versioned import VersionedTable
from spate.workspace import new_folder

SERVING_DATABASE = "flood_serving"
ANALYST_DATABASE = "flood_analytics"
PLOT_DATABASE = "model_plots"


def _stored(rows: DataFrame, label: str) -> VersionedTable:
    table = VersionedTable(rows.sparkSession, new_folder(rows.sparkSession, label))
    table.overwrite(rows)
    return table


def historical_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly polled readings into the history and return it with each row's merge action."""
    history, records = read_tables(
        spark, data_dir, "historical_readings", "bronze_records"
    )
    table = readings.write_history(history, new_folder(spark, "history"))
    readings.merge_polled_history(table, records)
    return table.read_with_actions().drop("week")


def active_warnings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly polled warnings and return the active warnings with each row's merge action."""
    warnings, records = read_tables(spark, data_dir, "flood_warnings", "bronze_records")
    table = _stored(active_warnings.get_active_warnings(warnings), "active-warnings")
    active_warnings.merge_polled_warnings(table, records)
    return table.read_with_actions()


def readings_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sensor error codes with null and return the history with updated rows flagged."""
    table = _stored(
        ensure_min_partitions(read_table(spark, data_dir, "historical_readings")),
        "history",
    )
    readings.nullify_error_codes(table)
    return (
        table.read_with_actions()
        .withColumn("was_updated", col("action") == "updated")
        .drop("action")
    )


def readings_delete_where(
    spark: SparkSession, data_dir: str, first_kept: date = date(2024, 1, 1)
) -> DataFrame:
    """Delete readings taken before ``first_kept`` and return the remaining history."""
    table = readings.write_partitioned_by_week(
        read_table(spark, data_dir, "historical_readings"), new_folder(spark, "history")
    )
    readings.delete_readings_before(table, first_kept)
    return table.read().drop("week")


def readings_checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live readings after adding a ``quality`` column and appending valid polled responses."""
    levels, records = read_tables(spark, data_dir, "water_levels", "bronze_records")
    table = _stored(
        levels.select("reading_id", "water_level", "processed_at"), "live-readings"
    )
    table.add_column("quality", "string")
    level_records = records.filter(col("topic") == topics.WATER_LEVELS)
    readings.append_valid_responses(table, level_records, new_folder(spark, "refusals"))
    return table.read()


def readings_consolidate_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live and historical readings, write them as ORC partitioned by month, and read them back."""
    consolidated = readings.consolidate_readings(
        *read_tables(spark, data_dir, "water_levels", "historical_readings")
    )
    return readings.write_partitioned_by_month(
        consolidated, new_folder(spark, "readings")
    )


def _read_station_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    return ChangeLog(read_table(spark, data_dir, "station_changes"), "station_id")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit timestamp, change counts and row count for each version of the station table."""
    return (
        _read_station_change_log(spark, data_dir)
        .history()
        .withColumnRenamed("keys_changed", "stations_changed")
    )


def table_as_of_version(
    spark: SparkSession, data_dir: str, version: int = 3
) -> DataFrame:
    """Return a snapshot of the station table as of the given version."""
    return _read_station_change_log(spark, data_dir).as_of_version(version)


def table_as_of_timestamp(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 1, 13, 50)
) -> DataFrame:
    """Return a snapshot of the station table as of the given timestamp."""
    return _read_station_change_log(spark, data_dir).as_of_timestamp(moment)


def table_version_diff(
    spark: SparkSession, data_dir: str, old_version: int = 3
) -> DataFrame:
    """Return the stations added, removed or changed since ``old_version``."""
    return _read_station_change_log(spark, data_dir).diff(old_version)
